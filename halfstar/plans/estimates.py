"""Jobs that compute approximate results from fixed-size sketches with minimal shuffling."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfstar.functions import calendar
from halfstar.operators.evaluation import prediction_bucket
from halfstar.operators.factors import BASELINE_STAGES
from halfstar.operators.fitting import fit_effects
from halfstar.operators.sketches import (
    build_distinct_sketches,
    estimate_quantiles,
    find_frequent_values,
)
from halfstar.sources.tables import read_valid_ratings

RESIDUAL_PERCENTILES = (5, 25, 50, 75, 95)

# The heavy-hitter threshold and the allowed count error, both as fractions of all ratings.
HEAVY_HITTER_FRACTION = 0.005
COUNT_TOLERANCE = 0.001


def approx_matrix_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the yearly and cumulative counts of distinct users and items."""
    ratings = read_valid_ratings(spark, data_dir).withColumn(
        "year", calendar.year(F.col("ts"))
    )
    # The window runs over one row of sketches per year.
    cumulative = Window.orderBy("year").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return build_distinct_sketches(ratings, ["year"], ["user_id", "item_id"]).select(
        "year",
        F.col("n").alias("n_ratings"),
        F.hll_sketch_estimate("user_id").alias("n_users"),
        F.hll_sketch_estimate("item_id").alias("n_items"),
        F.hll_sketch_estimate(F.hll_union_agg("user_id").over(cumulative)).alias(
            "users_to_date"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("item_id").over(cumulative)).alias(
            "items_to_date"
        ),
    )


def approx_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the item and user model's residual percentiles per half-star prediction bucket."""
    ratings = read_valid_ratings(spark, data_dir)
    model = fit_effects(ratings, BASELINE_STAGES)
    residuals = model.residuals(ratings).select(prediction_bucket(), "residual")
    probabilities = [percentile / 100 for percentile in RESIDUAL_PERCENTILES]
    return (
        estimate_quantiles(residuals, ["band"], "residual", probabilities)
        .withColumn("pct", F.lit(list(RESIDUAL_PERCENTILES)))
        .select("band", "n", F.inline(F.arrays_zip("pct", "residual")))
        .select("band", "pct", "n", "residual")
    )


def approx_heavy_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies that account for at least 0.5% of all ratings, with estimated counts."""
    ratings = read_valid_ratings(spark, data_dir)
    return (
        find_frequent_values(
            ratings, {"heaviest": "item_id"}, math.ceil(1 / COUNT_TOLERANCE)
        )
        .selectExpr("inline(heaviest) AS (item_id, n_estimate)", "n AS n_total")
        .filter(f"n_estimate >= {HEAVY_HITTER_FRACTION} * n_total")
    )
