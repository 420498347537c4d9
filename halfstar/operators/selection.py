"""Compute exact order statistics without a global sort.

Each pass builds a histogram with a fixed number of buckets, and the next pass subdivides the
bucket containing the target rank. Only bucket counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.literals import double

BUCKETS = 65_536

ValueRange = tuple[float, float]
RankSelector = Callable[[Column], Sequence[Column]]


@dataclass(frozen=True)
class OrderStatistic:
    """The ``value`` at ``rank`` among ``n`` rows. Ties occupy ranks ``range(start, stop)``."""

    value: float
    rank: int
    start: int
    stop: int
    n: int


def compute_order_statistics(
    rows: DataFrame,
    group_col: Column,
    value_col: Column,
    ranks: RankSelector,
    initial_spans: Mapping[int, ValueRange],
) -> dict[int, dict[int, OrderStatistic]]:
    """Return the values at the given zero-based ranks, keyed by group and rank.

    Intended for a small number of integer-keyed groups. ``ranks`` maps a group's row count to its
    target ranks. ``initial_spans`` maps each group to the value range to search first; a wrong
    range costs an extra pass but doesn't affect the result. Empty groups are omitted.
    """
    values = rows.select(group_col.alias("grp"), value_col.alias("value"))
    results: dict[int, dict[int, OrderStatistic]] = {}
    spans, bounds = dict(initial_spans), {}
    while spans:
        for key, rank, lo, hi, start, stop, n in _buckets_at(
            values, ranks, spans
        ).collect():
            if lo == hi:
                results.setdefault(key, {})[rank] = OrderStatistic(
                    lo, rank, start, stop, n
                )
            prev_span = bounds.get((key, rank), (lo, hi))
            bounds[key, rank] = min(
                (lo, hi), prev_span, key=lambda span: span[1] - span[0]
            )
        spans = {
            key: span
            for (key, rank), span in bounds.items()
            if rank not in results.get(key, {})
        }
    return results


def _buckets_at(
    values: DataFrame, ranks: RankSelector, spans: Mapping[int, ValueRange]
) -> DataFrame:
    """Return the histogram bucket containing each target rank.

    Values outside a group's span fall into an underflow or overflow bucket.
    """
    sql_bounds = {key: map(double, span) for key, span in spans.items()}
    cases = " ".join(
        f"WHEN {key} THEN if(value > {hi}, -1, width_bucket(value, {lo}, {hi}, {BUCKETS}))"
        for key, (lo, hi) in sql_bounds.items()
    )
    cumulative_window = Window.partitionBy("grp").orderBy("lo")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        values.filter(F.col("grp").isin(*spans))
        .groupBy("grp", F.expr(f"CASE grp {cases} END"))
        .agg(
            F.expr("min(value) AS lo"),
            F.expr("max(value) AS hi"),
            F.expr("count(*) AS size"),
        )
        .withColumns(
            {
                "stop": F.sum("size").over(cumulative_window),
                "n": F.sum("size").over(group_window),
            }
        )
        .withColumn("rank", F.explode(F.array(*ranks(F.col("n")))))
        .selectExpr("grp", "rank", "lo", "hi", "stop - size AS start", "stop", "n")
        .filter("start <= rank AND rank < stop")
    )
