"""Export the study's results as CSV and JSON Lines files for downstream tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.literals import double
from halfstar.operators import tuning
from halfstar.operators.evaluation import summarize_validation
from halfstar.operators.factors import ALL_STAGES, FINAL_STAGES, ITEM
from halfstar.operators.fitting import fit_effects
from halfstar.operators.joins import enrich, union_all
from halfstar.operators.profiles import mean_rating
from halfstar.operators.splits import StudySplits
from halfstar.plans.inputs import read_splits
from halfstar.session import run_concurrently
from halfstar.sources.exports import TEXT_FORMATS, Export
from halfstar.sources.scratch import materialize, resolve_output_folder, scratch_scope
from halfstar.sources.tables import read_table, create_summary_df

SECTIONS_SCHEMA = "format STRING, section STRING, name STRING, title STRING, n BIGINT, lam DOUBLE, value DOUBLE"


def build_result_tables(splits: StudySplits, movies: DataFrame) -> dict[str, DataFrame]:
    """Build the ``leaderboard`` in study order, the ``validation`` result and the final effects.

    Without test rows no penalty can be chosen, so there are no effects and nothing is validated.
    """
    spark = movies.sparkSession
    curves = tuning.run_grid_search(splits.train, splits.test, tuning.STUDY_MODELS)
    leaderboard, mu = run_concurrently(
        spark,
        lambda: materialize(tuning.leaderboard(curves).drop("n_effects")),
        lambda: mean_rating(splits.train),
    )
    lam = leaderboard.filter(F.col("model") == tuning.FINAL_MODEL.name).first().lam
    dev, holdout = (
        df.filter(F.lit(lam is not None)) for df in (splits.dev, splits.validation)
    )
    model = fit_effects(dev, FINAL_STAGES, lam or 0.0, mu)
    effects = {
        factor.name: table.selectExpr(
            factor.column, "n", f"{double(lam)} AS lam", "effect"
        )
        for factor, table in model.tables.items()
    }
    validation, effects[ITEM.name] = run_concurrently(
        spark,
        lambda: materialize(summarize_validation(model, holdout).drop("n_cold")),
        lambda: materialize(enrich(effects[ITEM.name], movies, "title")),
    )
    sorted_leaderboard = leaderboard.coalesce(1).sortWithinPartitions("position")
    return {"leaderboard": sorted_leaderboard, "validation": validation, **effects}


def export_study_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export leaderboard, validation result and final model as CSV and JSON, and read them back."""
    export = Export(resolve_output_folder(spark, output_dir) / "results")
    with scratch_scope():
        splits = read_splits(spark, data_dir, genres=True)
        with tuning.dev_in_blocks(splits, ALL_STAGES) as partitioned:
            export.replace(
                build_result_tables(partitioned, read_table(spark, data_dir, "movies"))
            )
    sections = [
        df.withColumns({"format": F.lit(file_format), "section": F.lit(section)})
        for file_format in TEXT_FORMATS
        for section, df in _read_export_sections(export, file_format).items()
    ]
    return union_all([create_summary_df(spark, [], SECTIONS_SCHEMA), *sections])


def _read_export_sections(export: Export, file_format: str) -> dict[str, DataFrame]:
    """Read each exported table as ``name`` and ``value`` rows with their supporting columns."""
    leaderboard, validation = (
        export.read(name, file_format) for name in ("leaderboard", "validation")
    )
    sections = {
        "leaderboard": leaderboard.selectExpr(
            "model AS name", "lam", "rmse_test AS value"
        ),
        "final": validation.unpivot("lam", ["mu", "rmse"], "name", "value"),
    }
    for factor in FINAL_STAGES:
        column_mapping = {factor.column: "name", "effect": "value"}
        effects = export.read(factor.name, file_format).withColumnsRenamed(
            column_mapping
        )
        sections[factor.name] = effects.withColumn("name", F.col("name").cast("string"))
    return sections
