"""Jobs that atomically replace the production model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.metrics import round_for_ranking, rmse
from halfstar.functions.ratings import RATING_COLUMNS, is_valid_rating_row
from halfstar.operators.effects import EffectModel
from halfstar.operators.factors import BASELINE_STAGES, DATE, FINAL_STAGES, GENRES
from halfstar.operators.fitting import extend_fit, fit_effects
from halfstar.operators.joins import enrich, lookup, union_all
from halfstar.operators.passes import parts_in_blocks
from halfstar.plans.inputs import read_ratings_with_genres
from halfstar.plans.loading import deduplicate_catalogue
from halfstar.session import run_concurrently
from halfstar.sources.files import Location
from halfstar.sources.models import ModelStore
from halfstar.sources.scratch import materialize, resolve_output_folder
from halfstar.sources.stored import SnapshotTable, VersionLog
from halfstar.sources.tables import read_table, create_summary_df, read_valid_ratings

# Number of most recent days held out for evaluation. The candidate is fitted on earlier events.
EVALUATION_DAYS = 7

COMPARISON_SCHEMA = (
    "model STRING, n_fit BIGINT, mu DOUBLE, n_trial BIGINT, n_unseen BIGINT, rmse DOUBLE, "
    "in_service BOOLEAN"
)


class CatalogueReleases:
    """Ratings enriched with titles and genres, versioned together with the model fitted on them.

    The base release stores all ratings. Later releases store the catalogue delta against the base,
    the ratings of the changed movies, and a model. One log entry commits all three atomically.
    """

    def __init__(self, location: Location) -> None:
        self.versions = VersionLog(location)

    def create(self, ratings: DataFrame, movies: DataFrame) -> None:
        """Create the base release if it doesn't exist."""
        if not self.versions.count():
            folder = self.versions.begin("release")
            SnapshotTable(folder / "movies").replace(movies)
            enriched = SnapshotTable(folder / "ratings").replace(
                enrich(ratings, movies)
            )
            ModelStore(folder / "model").save(fit_effects(enriched, FINAL_STAGES))
            VersionLog.commit(folder, {})

    def update(self, export: DataFrame) -> None:
        """Upsert the catalogue export as a new release, keeping mu and item and user effects."""
        base = self.versions.at(0).folder
        latest = self.versions.newest().folder
        retained_movies = _read_snapshot(latest, "movies").join(
            export, "item_id", "left_anti"
        )
        folder = self.versions.begin("release")
        delta = retained_movies.unionByName(export).subtract(
            _read_snapshot(base, "movies")
        )
        changes = SnapshotTable(folder / "movies").replace(delta)
        affected_ratings = _flag_changed_items(
            _read_snapshot(base, "ratings").select(*RATING_COLUMNS), changes
        ).filter("changed")
        SnapshotTable(folder / "ratings").replace(affected_ratings.drop("changed"))
        frozen = self.model().only(BASELINE_STAGES)
        ModelStore(folder / "model").save(
            extend_fit(frozen, self._ratings(folder), [GENRES, DATE])
        )
        VersionLog.commit(folder, {})

    def ratings(self) -> DataFrame:
        """Return the latest release's ratings, with title and genres."""
        return self._ratings(self.versions.newest().folder)

    def model(self, release: int | None = None) -> EffectModel:
        """Load the model for the given release number, defaulting to the latest."""
        version = (
            self.versions.newest() if release is None else self.versions.at(release)
        )
        return ModelStore(version.folder / "model").load()

    def _ratings(self, folder: Location) -> DataFrame:
        base = self.versions.at(0).folder
        if folder == base:
            return _read_snapshot(base, "ratings")
        flagged = _flag_changed_items(
            _read_snapshot(base, "ratings"),
            _read_snapshot(folder, "movies").select("item_id"),
        )
        return (
            flagged.filter("changed IS NULL")
            .drop("changed")
            .unionByName(_read_snapshot(folder, "ratings"))
        )


def _read_snapshot(folder: Location, name: str) -> DataFrame:
    return SnapshotTable(folder / name).read()


def _flag_changed_items(ratings: DataFrame, changes: DataFrame) -> DataFrame:
    return lookup(ratings, changes.withColumn("changed", F.lit(True)), "item_id")


def propagate_catalogue_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the catalogue export to the stored ratings and model; compare old and new effects."""
    releases = CatalogueReleases(resolve_output_folder(spark, output_dir) / "releases")
    _, (export, _) = run_concurrently(
        spark,
        lambda: releases.create(
            read_valid_ratings(spark, data_dir), read_table(spark, data_dir, "movies")
        ),
        lambda: deduplicate_catalogue(read_table(spark, data_dir, "movie_lines")),
    )
    releases.update(export)
    effects = union_all(
        model.only([GENRES, DATE])
        .to_frame()
        .toDF("factor", "level", f"n_{suffix}", f"effect_{suffix}")
        for suffix, model in [("old", releases.model(0)), ("new", releases.model())]
    )
    merged = effects.groupBy("factor", "level").agg(
        *(F.max(c).alias(c) for c in effects.columns[2:])
    )
    return merged.fillna(0, ["n_old", "n_new"])


def load_production_model(output: Location) -> EffectModel:
    """Load the model most recently promoted in ``output`` by :func:`retrain_and_promote`."""
    metadata = VersionLog(output / "in_service").newest().facts
    return ModelStore(output / metadata["model"]).load(metadata["version"])


def retrain_and_promote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain with the feed and promote the candidate if it has a lower RMSE on the latest week.

    The candidate is compared with the 'current' model, which is fitted on the history only and
    stays in production until a comparison has been saved.
    """
    output = resolve_output_folder(spark, output_dir)
    history = read_ratings_with_genres(spark, data_dir)
    train_events, eval_events = _split_train_eval_events(spark, data_dir)
    current = ModelStore(output / "current")
    candidate = ModelStore(output / "candidate")
    with parts_in_blocks(FINAL_STAGES, history, train_events) as (combined, history, _):
        models = run_concurrently(
            spark,
            lambda: current.save(fit_effects(history, FINAL_STAGES)),
            lambda: candidate.save(fit_effects(combined, FINAL_STAGES)),
        )
    if not VersionLog(output / "in_service").count():
        _promote_model(output, "current")

    (*old_stats, old_rmse), (*new_stats, new_rmse) = (
        _evaluate_model(model, eval_events) for model in models
    )
    promoted = None not in (old_rmse, new_rmse) and new_rmse < old_rmse
    rows = [("current", *old_stats, not promoted), ("candidate", *new_stats, promoted)]
    table = SnapshotTable(output / "comparison")
    comparison = table.replace(create_summary_df(spark, rows, COMPARISON_SCHEMA))
    _promote_model(output, "candidate" if promoted else "current")
    return comparison


def _split_train_eval_events(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    feed = (
        read_table(spark, data_dir, "rating_feed")
        .filter(is_valid_rating_row())
        .distinct()
    )
    feed_with_day = feed.select(
        *RATING_COLUMNS, F.expr("unix_date(date(received_at)) AS day")
    )
    events = materialize(
        enrich(feed_with_day, read_table(spark, data_dir, "movies"), "genres")
    )
    in_eval_window = (
        F.col("day") > (events.agg(F.max("day")).first()[0] or 0) - EVALUATION_DAYS
    )
    return [
        events.filter(condition).drop("day")
        for condition in (~in_eval_window, in_eval_window)
    ]


def _evaluate_model(model: EffectModel, eval_events: DataFrame) -> tuple:
    """Return ``n_fit, mu, n_trial, n_unseen, rmse`` and the RMSE rounded for comparison."""
    error = rmse(F.col("residual"))
    metrics = (
        F.count("*"),
        F.count_if(F.col("n_unseen") > 0),
        error,
        round_for_ranking(error),
    )
    return model.n_rows(), model.mu, *model.residuals(eval_events).agg(*metrics).first()


def _promote_model(output: Location, name: str) -> None:
    metadata = {
        "model": name,
        "version": ModelStore(output / name).versions.newest().number,
    }
    VersionLog.commit(VersionLog(output / "in_service").begin(name), metadata)
