"""Skew-resistant top-k queries and running totals that never put a large group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.operators.joins import lookup
from halfstar.operators.partitioning import prepare_for_join
from halfstar.sources.scratch import materialize

TOP_K = 10


def get_top_k(
    df: DataFrame, order_cols: Sequence[Column | str], k: int = TOP_K
) -> DataFrame:
    """Return the first ``k`` rows by ``order_cols``, with a 1-based ``position``."""
    position = F.row_number().over(Window.orderBy(*order_cols))
    return df.orderBy(*order_cols).limit(k).select(position.alias("position"), "*")


def get_top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    k: int = TOP_K,
) -> DataFrame:
    """Return each group's first ``k`` rows by ``order_cols``, with a 1-based ``rank``.

    Spark also applies the window group limit before the shuffle, so each partition shuffles at
    most ``k`` rows per group, regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def get_top_k_with_ties(
    df: DataFrame, score_col: str, key_col: str, k: int = TOP_K, descending: bool = True
) -> DataFrame:
    """Return the top ``k`` rows by ``score_col``, including ties, with ``rank`` and ``shown``.

    ``shown`` flags the first ``k``, breaking ties by the lowest unique ``key_col``. Those rows
    determine every rank, so the potentially many ties only need a filter. ``df`` is scanned twice.
    """
    order_cols = [
        F.desc(score_col) if descending else F.asc(score_col),
        F.asc_nulls_last(key_col),
    ]
    top_rows = df.orderBy(*order_cols).select(score_col, key_col).take(k)
    if not top_rows:
        return df.withColumns({"rank": F.lit(1), "shown": F.lit(True)})
    rank = F.array_position(
        F.lit([row[score_col] for row in top_rows]), F.col(score_col)
    )
    top_keys = [row[key_col] for row in top_rows]
    is_shown = F.coalesce(
        F.col(key_col).isin(top_keys), F.col(key_col).isNull() & F.lit(None in top_keys)
    )
    return df.withColumns({"rank": rank.cast("int"), "shown": is_shown}).filter(
        "rank > 0"
    )


def add_exclusive_prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add the sum of each of ``values`` over a group's preceding rows, ascending by ``order_cols``.

    A plain window would put a whole group in one task. Instead, rows are range-partitioned and
    summed within each range, then offset by the group's totals from preceding ranges.
    """
    ranged_df = df.repartitionByRange(*group_cols, *order_cols).withColumn(
        "_range", F.spark_partition_id()
    )
    ranged_df = materialize(ranged_df)
    range_keys = [*group_cols, "_range"]

    def sum_preceding(
        value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        total = F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
        return F.coalesce(total, F.lit(0))

    subtotals_df = ranged_df.groupBy(*range_keys).agg(
        *(F.sum(v).alias(name) for name, v in values.items())
    )
    offsets_df = subtotals_df.select(
        *range_keys,
        *(
            sum_preceding(F.col(name), group_cols, ["_range"]).alias(f"_{name}")
            for name in values
        ),
    )
    local_sums_df = ranged_df.withColumns(
        {name: sum_preceding(v, range_keys, order_cols) for name, v in values.items()}
    )
    total_cols = [(F.col(name) + F.col(f"_{name}")).alias(name) for name in values]
    return lookup(local_sums_df, prepare_for_join(offsets_df), *range_keys).select(
        *df.columns, *total_cols
    )
