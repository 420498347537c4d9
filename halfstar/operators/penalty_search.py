"""Penalty tuning for the item and user model, beyond a single shared grid search."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.polynomial import Chebyshev
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.literals import double, double_array_sql
from halfstar.functions.penalties import STAGED_GRID
from halfstar.operators.factors import BASELINE_STAGES
from halfstar.operators.fitting import fit_grid
from halfstar.operators.joins import lookup
from halfstar.operators.partitioning import HotKeys, choose_num_partitions
from halfstar.operators.tuning import compute_rmse_per_penalty
from halfstar.sources.scratch import materialize

# Each node makes the interpolated error curve over 0 to 20 about four times more accurate.
CURVE_NODES = 20

# Limit ratings per task, since each task holds aggregation state per user, fold and penalty.
RATINGS_PER_TASK = 100_000


def compute_baseline_curve(
    train_df: DataFrame, test_df: DataFrame, penalties: Sequence[float] = STAGED_GRID
) -> DataFrame:
    """Return ``(lam, rmse)`` for the item and user model. Unseen levels contribute 0."""
    fit = fit_grid(train_df, BASELINE_STAGES, penalties)
    error_sql = (
        f"rating - {double(fit.mu)} - coalesce(b_item, 0D) - coalesce(b_user, 0D)"
    )
    return compute_rmse_per_penalty(fit, test_df, {"baseline": error_sql}).drop("model")


def evaluate_penalty_pairs(
    train_df: DataFrame, test_df: DataFrame, penalties: Sequence[float]
) -> DataFrame:
    """Return ``(lam_item, lam_user, rmse)`` for every pair of penalties.

    A user's residual sum depends only on the item penalty, so one grid fit covers all pairs.
    """
    fit = fit_grid(train_df, BASELINE_STAGES, penalties)
    error_exprs = {
        str(
            i
        ): f"rating - {double(fit.mu)} - b_item - sum_user / (n_user + {double(lam)})"
        for i, lam in enumerate(penalties)
    }
    lam_user = F.lit([float(lam) for lam in penalties])[F.col("model").cast("int")]
    return compute_rmse_per_penalty(fit, test_df, error_exprs).select(
        F.col("lam").alias("lam_item"), lam_user.alias("lam_user"), "rmse"
    )


def assign_fold(n_folds: int) -> Column:
    """Return a deterministic fold index for each rating. Duplicate rows get the same fold."""
    digest = F.md5(F.concat_ws("|", "user_id", "item_id", "ts"))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % n_folds).cast(
        "int"
    )


def cross_validate_penalties(
    df: DataFrame, penalties: Sequence[float] = STAGED_GRID, n_folds: int = 5
) -> DataFrame:
    """Return ``(lam, mean_rmse, sd_rmse)`` from k-fold cross-validation.

    One pass computes every fold's item stage, and a second computes all user stages and errors.
    """
    df = materialize(df.withColumn("fold", assign_fold(n_folds)).drop("ts"))
    errors_df = _compute_fold_errors(
        _compute_user_sums(df, penalties, n_folds), penalties, n_folds
    )
    points_sql = ", ".join(
        f"struct({double(lam)} AS lam, avg({name}) AS mean_rmse, stddev_samp({name}) AS sd_rmse)"
        for lam, name in zip(penalties, errors_df.columns[1:])
    )
    return errors_df.selectExpr(f"array({points_sql}) AS curve").select(
        F.inline("curve")
    )


def _compute_user_sums(
    df: DataFrame, penalties: Sequence[float], n_folds: int
) -> DataFrame:
    """Aggregate item-stage residuals per user and ``lam`` for each held-out fold ``k``.

    ``fit_<k>`` sums over the training folds, and ``held_<k>`` and ``squares_<k>`` over the ``m_<k>``
    held-out ratings. These are much larger than the ratings, so they are computed after the shuffle.
    """
    item_totals_df = materialize(
        df.groupBy("item_id").agg(
            *(F.expr(f"count_if(fold != {k}) AS n_{k}") for k in range(n_folds)),
            *(
                F.expr(f"sum(if(fold != {k}, rating, 0D)) AS sum_{k}")
                for k in range(n_folds)
            ),
        )
    )
    means_df = item_totals_df.selectExpr(
        *(f"try_divide(sum(sum_{k}), sum(n_{k}))" for k in range(n_folds))
    )
    residual_exprs, agg_exprs = [], ["count(*) AS n"]
    for k, mu in enumerate(map(double, means_df.first())):
        item_effect = f"if(n_{k} > 0, (sum_{k} - n_{k} * {mu}) / (n_{k} + lam), 0D)"
        residual_exprs.append(f"rating - {mu} - {item_effect} AS rest_{k}")
        agg_exprs += [
            f"count_if(fold = {k}) AS m_{k}",
            f"sum(if(fold = {k}, 0D, rest_{k})) AS fit_{k}",
            f"sum(if(fold = {k}, rest_{k}, 0D)) AS held_{k}",
            f"sum(if(fold = {k}, rest_{k} * rest_{k}, 0D)) AS squares_{k}",
        ]

    def aggregate_residuals(subset_df: DataFrame) -> DataFrame:
        exploded_df = subset_df.selectExpr(
            "*", f"explode(array_distinct({double_array_sql(penalties)})) AS lam"
        )
        residuals_df = exploded_df.selectExpr("user_id", "lam", "fold", *residual_exprs)
        return residuals_df.groupBy("user_id", "lam").agg(*map(F.expr, agg_exprs))

    (hot_users,) = HotKeys.in_rows(df, [["user_id"]])
    joined_df = lookup(df, item_totals_df, "item_id")
    return hot_users.per_key(
        joined_df, choose_num_partitions(df, RATINGS_PER_TASK), aggregate_residuals
    )


def _compute_fold_errors(
    user_sums_df: DataFrame, penalties: Sequence[float], n_folds: int
) -> DataFrame:
    """Return one row per fold (``trial``) with an RMSE column per penalty; null for an empty fold.

    The squares of ``residual - user_effect`` expand to sums over the residuals, so the user effect
    does not have to be joined back to the ratings.
    """
    rmse_cols = []
    for k in range(n_folds):
        user_effect = f"if(n > m_{k}, fit_{k} / (n - m_{k} + lam), 0D)"
        sse_sql = f"abs(sum(squares_{k} - {user_effect} * (2 * held_{k} - m_{k} * {user_effect})))"
        rmse_cols.append(F.expr(f"sqrt(try_divide({sse_sql}, sum(m_{k})))"))
    penalty_errors_df = user_sums_df.groupBy("lam").agg(
        F.array(*rmse_cols).alias("errors")
    )
    fold_errors_df = penalty_errors_df.select(
        "lam", F.posexplode("errors").alias("trial", "rmse")
    )
    pivot_cols = [
        F.expr(f"max(if(lam = {double(lam)}, rmse, NULL)) AS rmse_{i}")
        for i, lam in enumerate(penalties)
    ]
    return fold_errors_df.groupBy("trial").agg(*pivot_cols)


def find_best_continuous_penalty(
    train_df: DataFrame, test_df: DataFrame, max_penalty: float = 20.0
) -> float | None:
    """Return the penalty in ``[0, max_penalty]`` with the lowest test error; None without test rows.

    The mean squared error is a rational function of lam whose poles lie at -1 and below, so it
    is very smooth in log(1 + lam). One grid fit at Chebyshev nodes therefore gives the whole curve
    to near machine precision, including the global minimum. A bracketing search would need a pass
    over the data per step and could converge to a local minimum.
    """
    log_max = np.log1p(max_penalty)
    nodes = log_max * (1 - np.cos(np.linspace(0, np.pi, CURVE_NODES))) / 2
    curve_points = (
        compute_baseline_curve(train_df, test_df, np.expm1(nodes).tolist())
        .dropna()
        .collect()
    )
    if not curve_points:
        return None
    penalties, errors = np.array(curve_points).T
    mse_curve = Chebyshev.fit(
        np.log1p(penalties), errors**2, CURVE_NODES - 1, domain=[0, log_max]
    )
    critical_points = np.clip(mse_curve.deriv().roots().real, 0, log_max)
    best_log_penalty = min([0.0, *sorted(critical_points), log_max], key=mse_curve)
    return min(float(np.expm1(best_log_penalty)), max_penalty)
