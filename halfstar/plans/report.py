"""Jobs that compute the study report's tables and headline metrics, without rendering them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.metrics import ERROR_DECIMALS
from halfstar.operators import profiles
from halfstar.operators.joins import union_all
from halfstar.operators.partitioning import many_lookups
from halfstar.operators.splits import labelled
from halfstar.plans.study import StudySettings, Study, build_archive_study
from halfstar.session import run_concurrently
from halfstar.sources.archive import Archive
from halfstar.sources.files import Location
from halfstar.sources.stored import SnapshotTable


def run_report(
    spark: SparkSession,
    ratings_dir: str,
    movies_dir: str,
    output_dir: str,
    settings: StudySettings = StudySettings(),
) -> DataFrame:
    """Run or resume the study on text files, write its report and return the headline metrics."""
    archive = Archive(spark, ratings_dir, movies_dir)
    return write_report(Study(archive, Location(spark, output_dir), settings))


def study_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the report tables and return the sixteen headline metrics."""
    return write_report(build_archive_study(spark, data_dir, output_dir))


@many_lookups()
def write_report(study: Study) -> DataFrame:
    """Write the report tables under ``report`` and return headline ``(metric, value)`` rows.

    Top and bottom rankings, profiles and histograms use only the train split to avoid leaking
    held-out data. They don't depend on any model and run concurrently with model tuning.
    """
    train = study.splits.train
    sections = run_concurrently(
        study.spark,
        lambda: _build_models_section(study),
        lambda: _build_data_section(study, train),
        lambda: _build_effects_section(study, train),
        lambda: _build_calendar_section(study, train),
    )
    metric_dfs = [df for section in sections for df in section]
    headlines = union_all(
        df.select(*(F.col(name).cast("double") for name in df.columns)).unpivot(
            [], None, "metric", "value"
        )
        for df in metric_dfs
    )
    return _write_report_table(study, "headlines", headlines)


def _write_report_table(study: Study, name: str, df: DataFrame) -> DataFrame:
    return SnapshotTable(study.output / "report" / name).replace(df)


def _build_data_section(study: Study, train: DataFrame) -> list[DataFrame]:
    _write_report_table(study, "input_preview", profiles.get_preview(study.enriched, 6))
    _write_report_table(study, "train_preview", profiles.get_preview(train, 10))
    density = _write_report_table(study, "density", profiles.compute_density(train))
    datasets = {"ratings": study.ratings, **vars(study.splits)}
    count_exprs = [f"count_if(split = '{name}') AS n_{name}" for name in datasets]
    return [
        labelled(**datasets).selectExpr(*count_exprs),
        density.select("n_users", "n_items", "n_cells", "density", "pct_missing"),
    ]


def _build_effects_section(study: Study, train: DataFrame) -> list[DataFrame]:
    items, users = profiles.build_item_and_user_profiles(train)
    titles = profiles.aggregate_ratings(train, "title")
    _write_report_table(
        study, "effect_histograms", profiles.compute_effect_histograms(items, users)
    )
    top = _write_report_table(
        study, "top_users", profiles.get_highest_rating_users(users)
    )
    bottom = _write_report_table(
        study, "bottom_titles", profiles.get_lowest_rated_titles(titles)
    )
    return [
        profiles.compare_support("user", top, users).selectExpr(
            "extreme_mean_n AS top_user_mean_n", "overall_mean_n AS all_user_mean_n"
        ),
        profiles.compare_support("item", bottom, items).selectExpr(
            "extreme_mean_n AS bottom_title_mean_n", "overall_mean_n AS all_item_mean_n"
        ),
    ]


def _build_calendar_section(study: Study, train: DataFrame) -> list[DataFrame]:
    profile = _write_report_table(
        study, "calendar_profiles", profiles.build_calendar_profile(train)
    )
    _write_report_table(
        study, "calendar_histograms", profiles.compute_calendar_histograms(profile)
    )
    return []


def _build_models_section(study: Study) -> list[DataFrame]:
    curves = study.curves.filter("lam IS NOT NULL")
    _write_report_table(
        study,
        "penalty_curves",
        curves.withColumn("rmse", F.bround("rmse", ERROR_DECIMALS)),
    )
    leaderboard = study.leaderboard.withColumn(
        "rmse_test", F.bround("rmse_test", ERROR_DECIMALS)
    )
    final_metrics = _write_report_table(study, "leaderboard", leaderboard).filter(
        F.col("model") == study.settings.final_model
    )
    return [final_metrics.selectExpr("lam AS final_lam", "rmse_final AS final_rmse")]
