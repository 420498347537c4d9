"""Jobs that estimate regularization penalties without a holdout set, and predict with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfstar.functions.literals import double
from halfstar.functions.metrics import round_for_ranking, rmse
from halfstar.operators.intervals import predict_with_intervals
from halfstar.operators.joins import enrich, union_all
from halfstar.operators.leave_one_out import (
    compute_leave_one_out_curves,
    predict_leave_one_out,
)
from halfstar.operators.tuning import (
    FINAL_MODEL,
    dev_in_blocks,
    SINGLE_EFFECT_MODELS,
    run_grid_search,
)
from halfstar.operators.variances import fit_with_estimated_penalties
from halfstar.plans.inputs import read_ratings_with_genres, read_splits
from halfstar.session import run_concurrently
from halfstar.sources.scratch import resolve_output_folder
from halfstar.sources.stored import SnapshotTable
from halfstar.sources.tables import read_table, create_summary_df, read_valid_ratings

ESTIMATES_SCHEMA = (
    "factor STRING, n_levels BIGINT, lam DOUBLE, noise_var DOUBLE, mean_std_error DOUBLE, "
    "rmse DOUBLE, grid_rmse DOUBLE"
)


def estimate_penalties(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each final stage's maximum-likelihood penalty and compare test RMSE to grid search.

    Estimation uses only the train split. Each level's effect and standard error is written to
    ``effects``. Without test rows there is nothing to compare, and the result is empty.
    """
    splits = read_splits(spark, data_dir, genres=True)
    if splits.test.isEmpty():
        return create_summary_df(spark, [], ESTIMATES_SCHEMA)
    with dev_in_blocks(splits, FINAL_MODEL.factors) as partitioned:
        fit, (grid_rmse,) = run_concurrently(
            spark,
            lambda: fit_with_estimated_penalties(
                partitioned.train, FINAL_MODEL.factors
            ),
            lambda: run_grid_search(partitioned.train, partitioned.test, [FINAL_MODEL])
            .agg(F.min("rmse"))
            .first(),
        )
        (test_rmse,) = (
            fit.model.predict(partitioned.test)
            .agg(rmse(F.expr("rating - pred")))
            .first()
        )
    levels = union_all(
        stage.table.selectExpr(
            f"'{factor.name}' AS factor",
            f"string({factor.column}) AS level",
            "n",
            "effect",
            "std_error",
            f"{double(stage.lam)} AS lam",
            f"{double(stage.noise_variance)} AS noise_var",
        )
        for factor, stage in fit.stages.items()
    )
    effects = SnapshotTable(
        resolve_output_folder(spark, output_dir) / "effects"
    ).replace(levels)
    return effects.groupBy("factor").agg(
        F.count("*").alias("n_levels"),
        F.max("lam").alias("lam"),
        F.max("noise_var").alias("noise_var"),
        F.avg("std_error").alias("mean_std_error"),
        F.expr(double(test_rmse)).alias("rmse"),
        F.expr(double(grid_rmse)).alias("grid_rmse"),
    )


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's prediction, standard error and 95% prediction interval.

    The four effects are fitted on the full history, each with its maximum-likelihood penalty.
    Users and movies with few or no ratings get wider intervals, so a service can suppress
    low-confidence predictions.
    """
    fit = fit_with_estimated_penalties(
        read_ratings_with_genres(spark, data_dir), FINAL_MODEL.factors
    )
    requests, movies = (
        read_table(spark, data_dir, name) for name in ("score_requests", "movies")
    )
    scored = predict_with_intervals(fit, enrich(requests, movies, "genres"))
    return scored.select("request_id", "pred", "std_error", "low", "high")


def leave_one_out_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact leave-one-out RMSE of the item model and the user model for 41 penalties."""
    curves = compute_leave_one_out_curves(
        read_valid_ratings(spark, data_dir), SINGLE_EFFECT_MODELS
    )
    rank_window = Window.partitionBy("model").orderBy(
        round_for_ranking(F.col("rmse")), "lam"
    )
    return curves.withColumn(
        "is_best", F.isnotnull("rmse") & (F.rank().over(rank_window) == 1)
    )


def leave_one_out_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating with its leave-one-out predictions from the best item and user models."""
    return predict_leave_one_out(
        read_valid_ratings(spark, data_dir), SINGLE_EFFECT_MODELS
    )
