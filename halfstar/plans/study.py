"""The end-to-end rating study, from raw text files to a validated model, in resumable stages."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass, fields
from fractions import Fraction
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.errors import DataCheckError
from halfstar.functions import calendar
from halfstar.functions.metrics import ERROR_DECIMALS, rmse
from halfstar.functions.penalties import SINGLE_GRID, STAGED_GRID, penalty_grid
from halfstar.functions.ratings import RATING_COLUMNS
from halfstar.operators import tuning
from halfstar.operators.effects import EffectModel
from halfstar.operators.joins import enrich, union_all
from halfstar.operators.partitioning import many_lookups
from halfstar.operators.passes import parts_in_blocks
from halfstar.operators.profiles import mean_rating
from halfstar.operators.sampling import HOLDOUT_FRACTION, add_sample_keys
from halfstar.operators.splits import (
    HOLDOUT_SEED,
    TUNING_SEED,
    Split,
    StudySplits,
    compute_split_coverage,
    build_holdout_split,
    build_tuning_split,
)
from halfstar.plans.loading import (
    valid_line_checksum,
    make_rating_table,
    write_quarantine,
    load_valid_catalogue,
)
from halfstar.session import run_concurrently
from halfstar.sources.archive import Archive
from halfstar.sources.audit import AuditMetrics
from halfstar.sources.files import Location
from halfstar.sources.models import ModelStore
from halfstar.sources.origin import validate_provenance
from halfstar.sources.scratch import materialize, resolve_output_folder, scratch_scope
from halfstar.sources.stored import SnapshotTable
from halfstar.sources.text import split_valid_and_rejected, parse_ratings


@dataclass(frozen=True)
class StudySettings:
    """Configuration for a study.

    The shares are the fractions sampled from each stratum. ``single_grid`` holds the penalties for
    single-effect models and ``staged_grid`` those for the others. The hour effect uses local time
    in ``zone``, while the date stays in UTC. ``final_model`` is refitted on dev and validated.
    """

    holdout_seed: int = HOLDOUT_SEED
    tuning_seed: int = TUNING_SEED
    holdout_share: Fraction = HOLDOUT_FRACTION
    tuning_share: Fraction = HOLDOUT_FRACTION
    single_grid: tuple[float, ...] = SINGLE_GRID
    staged_grid: tuple[float, ...] = STAGED_GRID
    zone: str = "UTC"
    final_model: str = tuning.FINAL_MODEL.name

    def __post_init__(self) -> None:
        if not (self.single_grid and self.staged_grid):
            raise ValueError("each grid needs at least one penalty")
        if self.final_model not in (names := [model.name for model in self.models]):
            raise ValueError(
                f"the final model must be one of {names}, not {self.final_model!r}"
            )

    @property
    def models(self) -> tuple[tuning.ModelSpec, ...]:
        return tuning.build_study_models(self.single_grid, self.staged_grid, self.zone)

    @property
    def final(self) -> tuning.ModelSpec:
        return next(model for model in self.models if model.name == self.final_model)

    def as_json(self) -> dict:
        return json.loads(json.dumps(asdict(self), default=str))


# Larger held-out sets and wider grids, for a service with users in the New York time zone.
EASTERN_SETTINGS = StudySettings(
    holdout_share=Fraction(1, 5),
    tuning_share=Fraction(1, 4),
    single_grid=penalty_grid(0, 20, 0.5),
    staged_grid=penalty_grid(2, 12, 0.5),
    zone="America/New_York",
    final_model="reg_hour",
)


class Study:
    """A resumable study run backed by one output folder.

    Each property is a stage that reads its persisted result or, if there is none, computes it from
    upstream stages and persists it. An interrupted study therefore resumes where it left off. An
    output folder initialized with different settings or input files is rejected.
    """

    def __init__(
        self,
        archive: Archive,
        output: Location,
        settings: StudySettings = StudySettings(),
    ) -> None:
        self.archive = archive
        self.output = output
        self.settings = settings
        self.spark = output.spark
        self._lines = SnapshotTable(output / "rating_lines", valid_line_checksum())
        provenance_file = output / "study.json"
        validate_provenance(
            provenance_file, settings=settings.as_json(), inputs=archive.fingerprint()
        )

    @cached_property
    def ratings(self) -> DataFrame:
        """The valid ratings, with sample keys for both splits. Lines are parsed only once."""
        seeds = self.settings.holdout_seed, self.settings.tuning_seed
        with scratch_scope():
            parsed_df = self._lines.read_or_build(
                lambda: add_sample_keys(
                    parse_ratings(self.archive.rating_lines()), *seeds
                )
            )
        valid_df, rejected_df = split_valid_and_rejected(parsed_df)
        if not self._table("quarantine/rating_lines").exists():
            write_quarantine(rejected_df, self.output, "rating_lines")
        return valid_df.drop("file_name")

    @cached_property
    def movies(self) -> DataFrame:
        """The catalogue, deduplicated by item id."""
        return self._stage(
            "movies", lambda: load_valid_catalogue(self.archive, self.output)
        )

    @property
    def enriched(self) -> DataFrame:
        """The valid ratings, enriched with title and genres."""
        return self._described(self.ratings).drop("date")

    @cached_property
    def splits(self) -> StudySplits:
        """The four validated splits, with title, genres and the UTC ``date`` of each rating."""
        tables = [
            make_rating_table(self.output / field.name) for field in fields(StudySplits)
        ]
        if not all(table.exists() for table in tables):
            with scratch_scope(), many_lookups():
                self._split(tables)
        return StudySplits(*(table.read() for table in tables))

    @cached_property
    def curves(self) -> DataFrame:
        """The test RMSE of the nine models: six penalty curves and three unregularized rows."""

        def compute_curves() -> DataFrame:
            splits, models = self.splits, self.settings.models
            factors = (factor for model in models for factor in model.factors)
            with parts_in_blocks(factors, splits.train, splits.test) as (
                _,
                train_df,
                test_df,
            ):
                return materialize(tuning.run_grid_search(train_df, test_df, models))

        return self._stage("curves", compute_curves)

    @cached_property
    def model(self) -> EffectModel | None:
        """The final model, refitted on dev using the train mean; None if it couldn't be tuned."""
        store = ModelStore(self.output / "model")
        final_spec = self.settings.final
        if store.exists():
            return store.load()
        splits = self.splits
        curve_df = self.curves.filter(F.col("model") == final_spec.name).fillna(
            0, "lam"
        )
        lam, mu = run_concurrently(
            self.spark,
            lambda: tuning.select_best_penalty(curve_df),
            lambda: mean_rating(splits.train),
        )
        if lam is None:
            return None
        with scratch_scope(), many_lookups(), parts_in_blocks(
            final_spec.factors, splits.dev
        ) as parts:
            fitted_model = final_spec.fit(parts[0], [lam], mu).at(lam)
            return store.save(fitted_model, settings=self.settings.as_json())

    @cached_property
    def leaderboard(self) -> DataFrame:
        """The nine models at their best penalties, plus the final model's validation RMSE."""
        return self._stage("leaderboard", self._validated_leaderboard)

    def _validated_leaderboard(self) -> DataFrame:
        final_rmse = None
        if self.model is not None:
            residuals_df = self.model.residuals(self.splits.validation)
            final_rmse = residuals_df.agg(
                F.bround(rmse(F.col("residual")), ERROR_DECIMALS)
            ).first()[0]
        is_final = F.col("model") == self.settings.final_model
        leaderboard_df = tuning.leaderboard(self.curves).drop("n_effects")
        return leaderboard_df.withColumn(
            "rmse_final", F.when(is_final, F.lit(final_rmse).cast("double"))
        )

    def _split(self, tables: list[SnapshotTable]) -> None:
        """Sample any incomplete splits from the unenriched ratings and write both subsets of each."""
        (dev_table, validation_table, train_table, test_table), settings = (
            tables,
            self.settings,
        )

        def split_dev(dev_df: DataFrame) -> None:
            if not test_table.exists():
                tuning_split = build_tuning_split(
                    dev_df, settings.tuning_seed, settings.tuning_share
                )
                self._store_split(tuning_split, train_table, test_table)

        if validation_table.exists():
            split_dev(dev_table.read().select(*RATING_COLUMNS))
            return
        holdout_split, _ = run_concurrently(
            self.spark,
            lambda: build_holdout_split(
                self.ratings, settings.holdout_seed, settings.holdout_share
            ),
            lambda: self.movies,
        )
        run_concurrently(
            self.spark,
            lambda: self._store_split(
                holdout_split, dev_table, validation_table, self._lines.tally()
            ),
            lambda: split_dev(holdout_split.fit),
        )

    def _store_split(
        self,
        split: Split,
        fit_table: SnapshotTable,
        held_out_table: SnapshotTable,
        parent_metrics: AuditMetrics | None = None,
    ) -> None:
        """Write both subsets of a split.

        The held-out table is committed last and only if its checks pass, so it marks completion.
        """
        fit_df = fit_table.read_or_build(lambda: self._described(split.fit))

        def validate_coverage(held_out_df: DataFrame) -> None:
            if n_unseen := compute_split_coverage(fit_df, held_out_df)[1]:
                raise DataCheckError(
                    f"{n_unseen} held-out users and items can't be fitted"
                )

        expected_metrics = parent_metrics and parent_metrics - fit_table.tally()
        held_out_table.replace(
            self._described(split.held),
            check=validate_coverage,
            expected=expected_metrics,
        )

    def _described(self, ratings_df: DataFrame) -> DataFrame:
        enriched_df = enrich(ratings_df.select(*RATING_COLUMNS), self.movies)
        return enriched_df.withColumn("date", calendar.date(F.col("ts")))

    def _stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        with scratch_scope(), many_lookups():
            return self._table(name).read_or_build(build)

    def _table(self, name: str) -> SnapshotTable:
        return SnapshotTable(self.output / name)


def run_study(
    spark: SparkSession,
    ratings_dir: str,
    movies_dir: str,
    output_dir: str,
    settings: StudySettings = StudySettings(),
) -> DataFrame:
    """Run or resume the study on folders of text files and return its final leaderboard."""
    archive = Archive(spark, ratings_dir, movies_dir)
    return Study(archive, Location(spark, output_dir), settings).leaderboard


def build_archive_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    settings: StudySettings = StudySettings(),
) -> Study:
    """Create a study for an archive stored as tables of raw lines in ``data_dir``."""
    return Study(
        Archive.in_tables(spark, data_dir),
        resolve_output_folder(spark, output_dir),
        settings,
    )


def configured_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = EASTERN_SETTINGS,
) -> DataFrame:
    """Run the study with custom settings and return its leaderboard with held-out row counts."""
    study = build_archive_study(spark, data_dir, output_dir, settings)
    leaderboard_df = study.leaderboard
    for name in ("test", "validation"):
        row_count = make_rating_table(study.output / name).tally().n
        leaderboard_df = leaderboard_df.withColumn(
            f"n_{name}", F.lit(row_count).cast("long")
        )
    return leaderboard_df


def rating_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load and split ratings, compare nine models, then refit and validate the four-effect model."""
    return build_archive_study(spark, data_dir, output_dir).leaderboard


def prepare_study_splits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and persist the study's four splits and return summary statistics for each."""
    splits_by_name = vars(build_archive_study(spark, data_dir, output_dir).splits)
    return union_all(
        split_df.agg(
            F.lit(name).alias("split"),
            F.count("*").alias("n"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_distinct("item_id").alias("n_items"),
            F.count_distinct("date").alias("n_dates"),
            F.count_if(F.isnull("title")).alias("n_unlisted"),
            F.avg("rating").alias("mean_rating"),
        )
        for name, split_df in splits_by_name.items()
    )
