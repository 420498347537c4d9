"""Jobs that compare models, penalties and factors by fitting on train and evaluating on test."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.metrics import rmse
from halfstar.functions.penalties import STAGED_GRID, penalty_grid, penalty_label
from halfstar.functions.ratings import RATING_COLUMNS
from halfstar.operators import factor_search, penalty_search, tuning
from halfstar.operators.effects import ModelSet
from halfstar.operators.factors import (
    BASELINE_STAGES,
    CALENDAR_FACTORS,
    GENRES,
    ITEM,
    USER,
    aggregate_by_level,
)
from halfstar.operators.fitting import fit_candidates, fit_effects
from halfstar.operators.joins import join_lookups, union_all
from halfstar.plans.inputs import read_ratings_for_split, read_splits
from halfstar.session import run_concurrently
from halfstar.sources.origin import fingerprint, validate_provenance
from halfstar.sources.partitioned import KeyedTable, partition_by_hash
from halfstar.sources.scratch import resolve_output_folder
from halfstar.sources.stored import SnapshotTable
from halfstar.sources.tables import create_summary_df


def unregularized_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE of the global mean and the four unregularized item and user models.

    'item_user' adds two independently fitted effects. 'item_then_user' fits the user effect on the
    item model's residuals.
    """
    splits = read_splits(spark, data_dir)
    item_model = fit_effects(splits.train, [ITEM], lam=0.0)
    user_sums = aggregate_by_level(
        item_model.residuals(splits.train), {USER: ["rating", "residual"]}
    )[USER]
    user_lookup = USER.lookup(
        user_sums, "sum_0 / n AS user_mean", "sum_1 / n AS net_effect"
    )
    mu = F.lit(item_model.mu)
    user_mean = F.col("user_mean")
    item_mean = F.col("pred")
    predictions = {
        "mean": mu,
        "item": item_mean,
        "user": user_mean,
        "item_user": item_mean + user_mean - mu,
        "item_then_user": item_mean + F.col("net_effect"),
    }
    rmse_exprs = [
        rmse(F.col("rating") - pred).alias(name) for name, pred in predictions.items()
    ]
    return (
        item_model.predict(join_lookups(splits.test, [user_lookup]))
        .agg(F.count("*").alias("n"), *rmse_exprs)
        .unpivot("n", list(predictions), "model", "rmse")
        .select("model", "n", "rmse")
    )


def sweep_single_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE of the regularized item model and user model at 41 penalties each."""
    splits = read_splits(spark, data_dir)
    return tuning.run_grid_search(
        splits.train, splits.test, tuning.SINGLE_EFFECT_MODELS
    )


def sweep_staged_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE of the two- to five-stage models at 21 penalties each."""
    splits = read_splits(spark, data_dir, genres=True)
    return tuning.run_grid_search(splits.train, splits.test, tuning.STAGED_MODELS)


def model_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a leaderboard of the nine models in study order, with best penalty and test RMSE."""
    leaderboard_df = _build_leaderboard(spark, data_dir).select(
        "position",
        "model",
        "lam",
        penalty_label(F.col("lam")).alias("lam_label"),
        "rmse_test",
    )
    return SnapshotTable(
        resolve_output_folder(spark, output_dir) / "leaderboard"
    ).replace(leaderboard_df)


def select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the simplest of the nine models whose test RMSE is within tolerance of the best."""
    selected_df = tuning.select_simplest_model(_build_leaderboard(spark, data_dir))
    return selected_df.select("model", "n_effects", "lam", "rmse_test", "best_rmse")


def _build_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    splits = read_splits(spark, data_dir, genres=True)
    return tuning.leaderboard(
        tuning.run_grid_search(splits.train, splits.test, tuning.STUDY_MODELS)
    )


def leaderboard_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effect tables of the nine models, each fitted on train with its best penalty."""
    splits = read_splits(spark, data_dir, genres=True)
    effect_dfs = [
        model.to_frame().withColumns({"model": F.lit(name), "lam": F.lit(model.lam)})
        for name, model in tuning.tune(
            splits.train, splits.test, tuning.STUDY_MODELS
        ).items()
    ]
    schema = (
        "model STRING, lam DOUBLE, factor STRING, level STRING, n BIGINT, effect DOUBLE"
    )
    return union_all([create_summary_df(spark, [], schema), *effect_dfs])


def leaderboard_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test ratings with one prediction column per model, using its best penalty."""
    splits = read_splits(spark, data_dir, genres=True)
    tuned_models = tuning.tune(splits.train, splits.test, tuning.STUDY_MODELS)
    model_names = [model.name for model in tuning.STUDY_MODELS]
    null_predictions = {
        name: F.lit(None).cast("double")
        for name in model_names
        if name not in tuned_models
    }
    predictions_df = (
        ModelSet(spark, tuned_models).predict(splits.test).withColumns(null_predictions)
    )
    return predictions_df.select(*RATING_COLUMNS, *model_names)


def tune_all_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: Sequence[tuning.ModelSpec] = tuning.PENALIZED_MODELS,
) -> DataFrame:
    """Persist the test RMSE of every model and penalty, and flag each model's best penalty.

    A rerun with the same ``output_dir`` reuses the persisted split and evaluates only the missing
    penalty curves. An output folder initialized with different input files is rejected.
    """
    output = resolve_output_folder(spark, output_dir)
    input_fingerprint = fingerprint(
        spark, *(f"{data_dir}/{name}.parquet" for name in ("ratings", "movies"))
    )
    validate_provenance(output / "tuning.json", inputs=input_fingerprint)
    train_table = SnapshotTable(output / "train")
    test_table = SnapshotTable(output / "test")
    if not (train_table.exists() and test_table.exists()):
        splits = read_splits(spark, data_dir, genres=True)
        run_concurrently(
            spark,
            lambda: train_table.read_or_build(lambda: splits.train),
            lambda: test_table.read_or_build(lambda: splits.test),
        )

    results_table = KeyedTable(
        output / "results", ["model", "lam"], partition_by_hash("model", count=1)
    )
    existing_keys = (
        set(results_table.read().select("model", "lam").collect())
        if results_table.exists()
        else set()
    )
    pending_models = [
        m for m in models if any((m.name, lam) not in existing_keys for lam in m.grid)
    ]
    for group in tuning.group_models_by_fit(pending_models):
        results_table.upsert(
            tuning.run_grid_search(train_table.read(), test_table.read(), group)
        )
    return results_table.read().withColumn(
        "is_best", tuning.is_best(["lam"], per=["model"])
    )


def separate_lambda_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the item and user model's test RMSE for every pair of integer penalties up to 10."""
    splits = read_splits(spark, data_dir)
    rmse_df = penalty_search.evaluate_penalty_pairs(
        splits.train, splits.test, penalty_grid(0, 10, 1)
    )
    return rmse_df.select(
        F.col("lam_item").cast("int"),
        F.col("lam_user").cast("int"),
        "rmse",
        tuning.is_best(["lam_item", "lam_user"]).alias("is_best"),
    )


def cross_validated_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the item and user model's penalty curve using five-fold cross-validation."""
    return penalty_search.cross_validate_penalties(
        read_ratings_for_split(spark, data_dir)
    )


def refine_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item and user model's best continuous penalty (up to 20) and best grid penalty."""
    splits = read_splits(spark, data_dir)
    refined_lam = penalty_search.find_best_continuous_penalty(splits.train, splits.test)
    penalties = sorted({*STAGED_GRID, refined_lam or 0.0})
    curve_point = F.struct("rmse", "lam")
    return (
        penalty_search.compute_baseline_curve(splits.train, splits.test, penalties)
        .agg(
            F.min(curve_point).alias("best"),
            F.min(F.when(F.col("lam").isin(*STAGED_GRID), curve_point)).alias("grid"),
        )
        .selectExpr(
            "best.lam", "best.rmse", "grid.lam AS grid_lam", "grid.rmse AS grid_rmse"
        )
        .dropna()
    )


def calendar_factor_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE with each calendar factor added after item, user and genres."""
    splits = read_splits(spark, data_dir, genres=True)
    base_model = fit_effects(splits.train, [*BASELINE_STAGES, GENRES])
    candidates = fit_candidates(base_model.residuals(splits.train), CALENDAR_FACTORS)
    rmse_df = factor_search.evaluate_candidates(
        base_model.residuals(splits.test), candidates
    )
    return rmse_df.unpivot("base_rmse", None, "factor", "rmse").select(
        "factor", "rmse", "base_rmse"
    )


def factor_order_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE for all 24 permutations of the final model's four factors."""
    splits = read_splits(spark, data_dir, genres=True)
    return factor_search.evaluate_factor_orders(
        splits.train, splits.test, tuning.FINAL_MODEL.factors
    )


def forward_factor_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run greedy forward selection and return the factor added and test RMSE at each step."""
    splits = read_splits(spark, data_dir, genres=True)
    candidates = [*BASELINE_STAGES, GENRES, *CALENDAR_FACTORS]
    steps = factor_search.select_forward(splits.train, splits.test, candidates)
    step_rows = [(index, *step) for index, step in enumerate(steps)]
    return create_summary_df(spark, step_rows, "step INT, factor STRING, rmse DOUBLE")
