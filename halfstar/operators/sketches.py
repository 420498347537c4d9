"""Fixed-size column sketches, built with a two-stage aggregation.

Each input partition produces one sketch per group. At high partition counts a single merge task
would become the bottleneck, so adjacent partitions are merged first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.literals import double_array_sql

PARTITIONS_PER_MERGE = 1_000

# 2^14 registers give distinct counts with a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# A KLL sketch of this size has a rank error below 0.1%.
QUANTILE_SKETCH_SIZE = 4_000

# Counters per top-k value. Keeps the overcount below 1/(7k) of the total row count.
COUNTERS_PER_VALUE = 20

# Spark limits a sketch to one million counters.
MAX_FREQUENT_VALUES = 1_000_000 // COUNTERS_PER_VALUE


def find_frequent_values(
    df: DataFrame, expressions: Mapping[str, str], k: int
) -> DataFrame:
    """Return one row with ``n`` and a top-``k`` ``(item, count)`` array per named SQL expression.

    Every value occurring in more than 1/k of the rows is included, and counts are never
    underestimated. The result is empty if ``df`` is empty.
    """
    n_counters = COUNTERS_PER_VALUE * k
    sketch_exprs = {
        name: (
            f"approx_top_k_accumulate({expression}, {n_counters})",
            f"approx_top_k_estimate(approx_top_k_combine({name}, {n_counters}), {k})",
        )
        for name, expression in expressions.items()
    }
    return _aggregate_in_two_stages(df, [], sketch_exprs)


def build_distinct_sketches(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``n`` per group, with each of ``columns`` aggregated into a HyperLogLog sketch."""
    sketch_exprs = {
        name: (
            f"hll_sketch_agg({name}, {DISTINCT_SKETCH_BITS})",
            f"hll_union_agg({name})",
        )
        for name in columns
    }
    return _aggregate_in_two_stages(df, group_cols, sketch_exprs)


def estimate_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    column: str,
    probabilities: Sequence[float],
) -> DataFrame:
    """Return ``n`` per group, with ``column`` aggregated into an array of approximate quantiles."""
    partial_agg = f"kll_sketch_agg_double({column}, {QUANTILE_SKETCH_SIZE})"
    final_agg = f"kll_sketch_get_quantile_double(kll_merge_agg_double({column}), {double_array_sql(probabilities)})"
    return _aggregate_in_two_stages(df, group_cols, {column: (partial_agg, final_agg)})


def _aggregate_in_two_stages(
    df: DataFrame,
    group_cols: Sequence[str],
    sketch_exprs: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Apply the ``(partial, final)`` SQL aggregates in ``sketch_exprs``, keyed by output column.

    The final aggregation always has a grouping key. Without one, an empty partition would merge
    zero sketches, which makes ``approx_top_k_combine`` fail.
    """
    agg_exprs = {"n": ("count(*)", "sum(n)"), **sketch_exprs}
    return (
        df.withColumn(
            "_merge", F.expr(f"spark_partition_id() DIV {PARTITIONS_PER_MERGE}")
        )
        .groupBy(*group_cols, "_merge")
        .agg(
            *(
                F.expr(f"{partial_agg} AS {name}")
                for name, (partial_agg, _) in agg_exprs.items()
            )
        )
        .groupBy(*group_cols, F.lit(True).alias("_all"))
        .agg(
            *(
                F.expr(f"{final_agg} AS {name}")
                for name, (_, final_agg) in agg_exprs.items()
            )
        )
        .drop("_all")
    )
