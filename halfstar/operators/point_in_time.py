"""Point-in-time rating aggregates for each request, without leakage of future data.

Requests and ratings are ordered by time in three scopes: global, per item and per user. Each
request reads the running totals at its timestamp in every scope. Events are range-partitioned,
so neither the global scope nor a hot item ends up in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.penalties import DEFAULT_PENALTY, regularized_mean
from halfstar.operators.joins import union_all
from halfstar.operators.ranking import add_exclusive_prefix_sums

# SQL expression for the grouping key of each scope.
SCOPE_KEYS = {"all": "0L", "item": "item_id", "user": "user_id"}


def compute_totals_as_of(requests_df: DataFrame, ratings_df: DataFrame) -> DataFrame:
    """Return ``<scope>_n`` and ``<scope>_sum`` per ``request_id`` for ratings known before ``ts``.

    ``known_at`` in ``ratings_df`` is the Unix second at which each rating became available. A
    request with a null timestamp sees no ratings, and a null user or item has no ratings.

    Ratings from before the first request are pre-aggregated into one row per scope and key ahead
    of the sort, and those at or after the last request are filtered out.
    """
    min_ts, max_ts = (
        F.lit(ts) for ts in requests_df.agg(F.min("ts"), F.max("ts")).first()
    )
    known_at = F.col("known_at")
    events_df = ratings_df.filter(known_at < max_ts).withColumn(
        "ts", F.when(known_at >= min_ts, known_at)
    )
    grouped = _explode_by_scope(events_df, "rating").groupBy("line", "key", "ts")
    increments_df = grouped.agg(
        F.count("*").alias("n"), F.sum("rating").alias("rating_sum")
    )
    # Nulls sort first, so a request (null n) precedes ratings with the same timestamp.
    cumulative_df = add_exclusive_prefix_sums(
        union_all([_explode_by_scope(requests_df, "request_id"), increments_df]),
        ["line", "key"],
        ["ts", "n", "request_id"],
        {"n_before": F.col("n"), "sum_before": F.col("rating_sum")},
    )
    agg_exprs = [
        F.expr(f"sum(if(line = {index}, {stat}_before, 0)) AS {scope}_{stat}")
        for index, scope in enumerate(SCOPE_KEYS)
        for stat in ("n", "sum")
    ]
    return cumulative_df.filter("n IS NULL").groupBy("request_id").agg(*agg_exprs)


def compute_scores_as_of(
    requests_df: DataFrame, ratings_df: DataFrame, lam: float = DEFAULT_PENALTY
) -> DataFrame:
    """Compute each request's mean, effects and prediction from :func:`compute_totals_as_of`.

    Item and user effects are fitted independently around the request's point-in-time mean, and are
    0 without ratings. If no ratings are known yet, ``mu`` and ``pred`` are null.
    """
    mu, stage_cols = F.try_divide("all_sum", "all_n"), {}
    for scope in ("item", "user"):
        n = F.col(f"{scope}_n")
        total = F.col(f"{scope}_sum")
        effect = F.when(n > 0, regularized_mean(total - n * mu, n, lam)).otherwise(0.0)
        stage_cols |= {f"{scope}_n": n, f"{scope}_effect": effect}
    return compute_totals_as_of(requests_df, ratings_df).select(
        "request_id",
        F.col("all_n").alias("n_known"),
        mu.alias("mu"),
        *(column.alias(name) for name, column in stage_cols.items()),
        (mu + stage_cols["item_effect"] + stage_cols["user_effect"]).alias("pred"),
    )


def _explode_by_scope(df: DataFrame, value_col: str) -> DataFrame:
    explode_sql = f"posexplode(array({', '.join(SCOPE_KEYS.values())})) AS (line, key)"
    return df.selectExpr(explode_sql, "ts", value_col).dropna(subset="key")
