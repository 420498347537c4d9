"""Evaluation of fitted models on held-out data."""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.metrics import TARGET_RMSE, rmse
from halfstar.functions.ratings import clip_to_scale
from halfstar.operators.effects import EffectModel, effect_or_zero
from halfstar.operators.joins import join_lookups, union_all
from halfstar.operators.partitioning import ensure_parallelism
from halfstar.sources.scratch import materialize

# The z-score for a two-sided 95% confidence interval.
Z_95 = 1.96

NUM_RESAMPLES = 500

# Larger Poisson counts have a probability below 2**-64, the resolution of a 64-bit hash.
MAX_POISSON_COUNT = 20


def summarize_validation(model: EffectModel, ratings: DataFrame) -> DataFrame:
    """Return one row with the model's parameters, its RMSE and whether that meets the target.

    ``n_unseen`` counts rows with any unseen level, and ``n_cold`` counts cold-start rows, which
    have an unseen user or item.
    """
    n, error = F.count("*"), rmse(F.col("residual"))
    return model.residuals(ratings).agg(
        F.when(n > 0, F.lit(model.lam)).cast("double").alias("lam"),
        F.when(n > 0, F.lit(model.mu)).cast("double").alias("mu"),
        n.alias("n"),
        F.count_if(F.col("n_unseen") > 0).alias("n_unseen"),
        error.alias("rmse"),
        (error < TARGET_RMSE).alias("meets_target"),
        F.expr("count_if(b_item IS NULL OR b_user IS NULL) AS n_cold"),
    )


def evaluate_unseen_policies(model: EffectModel, ratings: DataFrame) -> DataFrame:
    """Return ``(policy, n, n_unseen, rmse)`` for four policies for handling unseen levels.

    'strict' returns a null RMSE if any row has an unseen level, 'skip' excludes such rows, 'zero'
    uses an effect of 0, and 'zero_clipped' also clips predictions to the rating scale.
    """
    residual = F.col("residual")
    is_seen = F.col("n_unseen") == 0
    errors = model.residuals(ratings).agg(
        F.count("*").alias("n"),
        F.count_if(~is_seen).alias("unseen"),
        rmse(F.when(is_seen, residual)).alias("strict"),
        F.sqrt(F.avg(F.when(is_seen, residual * residual))).alias("skip"),
        rmse(residual).alias("zero"),
        rmse(F.col("rating") - clip_to_scale(F.col("pred"))).alias("clipped"),
    )
    return errors.selectExpr("""stack(4,
            'strict', n, unseen, strict,
            'skip', n - unseen, unseen, skip,
            'zero', n, unseen, zero,
            'zero_clipped', n, unseen, clipped
        ) AS (policy, n, n_unseen, rmse)""")


def compute_errors_by_support(
    marginal_model: EffectModel, ratings: DataFrame
) -> DataFrame:
    """Compute raw and regularized RMSE for each independently fitted factor, bucketed by support.

    ``band`` is a level's row count rounded down to a power of two. All levels must be in the model.
    """
    lookups = [
        factor.lookup(
            table, f"struct(n, resid_sum / n AS raw, effect) AS {factor.name}"
        )
        for factor, table in marginal_model.tables.items()
    ]
    factor_names = [factor.name for factor in marginal_model.tables]
    centred = F.col("rating") - F.lit(marginal_model.mu)
    return (
        join_lookups(ratings, lookups)
        .unpivot("rating", factor_names, "entity", "level")
        .groupBy("entity", F.expr("shiftleft(1L, length(bin(level.n)) - 1) AS band"))
        .agg(
            F.count("*").alias("n"),
            rmse(centred - F.col("level.raw")).alias("rmse_raw"),
            rmse(centred - F.col("level.effect")).alias("rmse_shrunk"),
        )
    )


def compute_calibration(predictions: DataFrame) -> DataFrame:
    """Compute mean ``pred``, mean ``rating``, RMSE and MAE per half-star prediction bucket."""
    error = F.col("rating") - F.col("pred")
    return predictions.groupBy(prediction_bucket()).agg(
        F.count("*").alias("n"),
        F.avg("pred").alias("mean_pred"),
        F.avg("rating").alias("mean_rating"),
        rmse(error).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
    )


def prediction_bucket() -> Column:
    """Return the index of the half-star bucket that contains ``pred``."""
    return F.floor(2 * F.col("pred")).cast("int").alias("band")


def evaluate_stage_gains(model: EffectModel, ratings: DataFrame) -> DataFrame:
    """Run a paired test of whether each stage significantly reduces the squared error."""
    gains = []
    residual_before = F.col("rating") - F.lit(model.mu)
    for factor in model.tables:
        residual_after = residual_before - effect_or_zero(factor)
        gain = residual_before * residual_before - residual_after * residual_after
        gains.append(
            F.struct(
                F.lit(factor.name).alias("factor"),
                F.avg(gain).alias("mean_gain"),
                F.try_divide(F.stddev_samp(gain), F.sqrt(F.count("*"))).alias(
                    "std_error"
                ),
            )
        )
        residual_before = residual_after
    is_significant = F.coalesce(
        F.col("mean_gain") > Z_95 * F.col("std_error"), F.lit(False)
    )
    stages = model.predict(ratings, "zero").agg(F.array(*gains).alias("stages"))
    return stages.select(F.inline("stages")).withColumn("significant", is_significant)


def compute_rmse_interval(
    residuals: DataFrame, num_resamples: int = NUM_RESAMPLES, seed: int = 0
) -> DataFrame:
    """Return one row with the RMSE of the ``residual`` column and its 95% confidence interval.

    Uses a Poisson bootstrap over users. Each weight is derived from a hash of the user and the
    resample, so sampling is deterministic and only per-resample partial sums are shuffled.
    """
    user_sums = materialize(
        residuals.groupBy("user_id").agg(
            F.count("*").alias("n"), F.expr("sum(residual * residual) AS squares")
        )
    )
    point_estimate = user_sums.selectExpr(
        "coalesce(sum(n), 0) AS n",
        "count(*) AS n_users",
        "sqrt(sum(squares) / sum(n)) AS rmse",
    )
    interval = (
        ensure_parallelism(user_sums)
        .withColumn("resample", F.explode(F.sequence(F.lit(1), F.lit(num_resamples))))
        .withColumn("hash", F.xxhash64(F.lit(seed), "user_id", "resample"))
        .withColumn("times", _sample_poisson(F.col("hash")))
        .groupBy("resample")
        .agg(F.expr("sqrt(try_divide(sum(times * squares), sum(times * n))) AS rmse"))
        .selectExpr("percentile(rmse, 0.025) AS lo", "percentile(rmse, 0.975) AS hi")
    )
    unioned = union_all([point_estimate, interval])
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def _sample_poisson(random_long: Column) -> Column:
    """Convert a uniform 64-bit integer to a Poisson(1) sample by inverse transform sampling."""
    cum_weights = list(
        accumulate(Fraction(1, math.factorial(k)) for k in range(MAX_POISSON_COUNT + 1))
    )
    sample = F.lit(MAX_POISSON_COUNT)
    for count in reversed(range(MAX_POISSON_COUNT)):
        threshold = int(cum_weights[count] / cum_weights[-1] * 2**64) - 2**63
        sample = F.when(random_long < threshold, count).otherwise(sample)
    return sample
