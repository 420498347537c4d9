"""Exact leave-one-out cross-validation in closed form, without splitting or refitting.

Let x be a rating minus the mean of all N ratings, and s the sum of the n such x in its level.
Leaving the rating out lowers the mean by c x, where c = 1 / (N - 1), and leaves m = n - 1 rows in
the level. Their effect is then w (s - x + m c x), with w = 1 / (m + lam), or w = 0 if m = 0. The
error is a x - w s, where a = 1 + c + w (1 - m c), so the level's sum of squared errors is
a^2 sum(x^2) + w (n w - 2 a) s^2. Since a and w depend on the level only through n, levels with the
same row count are aggregated before the penalties are evaluated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.literals import double
from halfstar.functions.metrics import round_for_ranking
from halfstar.operators.factors import (
    Factor,
    HotLevels,
    aggregate_by_level,
    add_factor_columns,
)
from halfstar.operators.joins import join_lookups, union_all
from halfstar.operators.tuning import ModelSpec
from halfstar.sources.tables import create_summary_df


def compute_leave_one_out_curves(
    rows: DataFrame, models: Sequence[ModelSpec]
) -> DataFrame:
    """Return ``(model, lam, n, rmse)`` for each single-effect model and each of its penalties.

    Duplicates of a held-out rating stay in the training data. The RMSE is null with fewer than
    two rows.
    """
    n_rows, _, sums = _compute_centred_sums(rows, models)
    if n_rows < 2:
        points = [
            (model.name, lam, n_rows, None)
            for model in models
            for lam in model.penalties
        ]
        schema = "model STRING, lam DOUBLE, n BIGINT, rmse DOUBLE"
        return create_summary_df(rows.sparkSession, points, schema)
    return union_all(
        _compute_error_curve(sums[model.factors[0]], model, n_rows) for model in models
    )


def predict_leave_one_out(rows: DataFrame, models: Sequence[ModelSpec]) -> DataFrame:
    """Add the selected penalty ``<model>_lam`` and the leave-one-out prediction ``<model>_pred``.

    Each single-effect model uses the penalty with the lowest leave-one-out error, breaking ties by
    the smallest penalty. Given that penalty, a row's own rating does not leak into its prediction,
    so the column can be a feature of another model. Duplicates of a held-out rating stay in the
    training data. Both columns are null with fewer than two rows.
    """
    n_rows, mu, sums = _compute_centred_sums(rows, models)
    if n_rows < 2:
        names = [
            f"{model.name}_{suffix}" for model in models for suffix in ("lam", "pred")
        ]
        return rows.withColumns(dict.fromkeys(names, F.expr(double(None))))
    hot_levels = HotLevels()
    lookups = []
    added_cols = []
    for model in models:
        (factor,), count_col, sum_col = (
            model.factors,
            f"_n_{model.name}",
            f"_s_{model.name}",
        )
        curve = _compute_error_curve(sums[factor], model, n_rows)
        lam = F.lit(curve.orderBy(round_for_ranking(F.col("rmse")), "lam").first().lam)
        lookups.append(
            hot_levels.lookup(
                factor, sums[factor], f"n AS {count_col}", f"sum_0 AS {sum_col}"
            )
        )
        a, w = _compute_weights(F.col(count_col), lam, n_rows)
        pred = F.col("rating") - a * (F.col("rating") - mu) + w * F.col(sum_col)
        added_cols += [lam.alias(f"{model.name}_lam"), pred.alias(f"{model.name}_pred")]
    return join_lookups(add_factor_columns(rows, sums), lookups).select(
        *rows.columns, *added_cols
    )


def _compute_centred_sums(
    rows: DataFrame, models: Sequence[ModelSpec]
) -> tuple[int, float | None, dict[Factor, DataFrame]]:
    """Return the row count, mean rating and, given two or more rows, level sums of x and x^2."""
    if any(len(model.factors) != 1 for model in models):
        raise ValueError(
            "leaving one out has a closed form only for models of one effect"
        )
    n_rows, mu = rows.agg(F.count("*"), F.avg("rating")).first()
    if n_rows < 2:
        return n_rows, mu, {}
    x = f"(rating - {double(mu)})"
    return (
        n_rows,
        mu,
        aggregate_by_level(
            rows, {model.factors[0]: [x, f"{x} * {x}"] for model in models}
        ),
    )


def _compute_weights(n: Column, lam: Column, n_rows: int) -> tuple[Column, Column]:
    """Return the weights a and w (see the module docstring) for a level with ``n`` rows."""
    m, c = n - 1, 1 / (n_rows - 1)
    w = F.when(m > 0, 1 / (m + lam)).otherwise(0.0)
    return 1 + c + w * (1 - m * c), w


def _compute_error_curve(sums: DataFrame, model: ModelSpec, n_rows: int) -> DataFrame:
    n = F.col("n")
    a, w = _compute_weights(n, F.col("lam"), n_rows)
    squared_errors = a * a * F.col("squares") + w * (n * w - 2 * a) * F.col(
        "squared_sums"
    )
    return (
        sums.groupBy("n")
        .agg(
            F.expr("sum(sum_1) AS squares"),
            F.expr("sum(sum_0 * sum_0) AS squared_sums"),
        )
        .withColumn("lam", F.explode(F.lit([float(lam) for lam in model.penalties])))
        .groupBy(F.lit(model.name).alias("model"), "lam")
        .agg(
            F.lit(n_rows).cast("long").alias("n"),
            F.sqrt(F.greatest(F.sum(squared_errors), F.lit(0.0)) / n_rows).alias(
                "rmse"
            ),
        )
    )
