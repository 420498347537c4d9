"""Categorical factors for effect models, and aggregations by factor level."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.calendar import GRAINS, to_local_seconds
from halfstar.operators.joins import Lookup
from halfstar.operators.partitioning import HotKeys, fits_broadcast
from halfstar.sources.scratch import materialize, materialize_partitions, release


@dataclass(frozen=True)
class Factor:
    """A categorical column with one effect per distinct value (level).

    ``null_is_level`` treats null as a category rather than a missing key. ``grows`` marks factors
    whose cardinality grows with the data, so joining their effects may need a shuffle. Calendar
    factors use local time in ``zone``.
    """

    name: str
    column: str
    null_is_level: bool = False
    grows: bool = False
    zone: str = "UTC"

    def lookup(self, table: DataFrame, *expressions: str) -> Lookup:
        """Build a lookup of SQL expressions keyed by level. ``table`` has one row per level."""
        selected = table.selectExpr(self.column, *expressions)
        return Lookup(selected, [self.column], self.null_is_level)


ITEM = Factor("item", "item_id", grows=True)
USER = Factor("user", "user_id", grows=True)
GENRES = Factor("genres", "genres", null_is_level=True)
DATE = Factor("date", "date")
HOUR = Factor("hour", "hour")

CALENDAR_FACTORS = tuple(Factor(grain, grain) for grain in GRAINS)

# The stages of the study's full, final and baseline models.
ALL_STAGES = (ITEM, USER, GENRES, DATE, HOUR)
FINAL_STAGES = (ITEM, USER, GENRES, DATE)
BASELINE_STAGES = (ITEM, USER)


class HotLevels:
    """Per-factor cache of a training set's hot keys, derived from the counts in its effect tables.

    Joins against that training set, or a random sample of it, need no extra scan to detect skew.
    """

    def __init__(self) -> None:
        self._found: dict[Factor, HotKeys] = {}

    def of(self, factor: Factor, table: DataFrame) -> HotKeys:
        """Return the factor's hot keys. ``table`` must have each level's row count in ``n``."""
        if factor not in self._found:
            self._found[factor] = HotKeys.in_counts(table, [factor.column])
        return self._found[factor]

    def in_rows(self, factor: Factor, df: DataFrame) -> HotKeys:
        """Return the hot keys of a factor that isn't fitted yet, scanning ``df`` at most once."""
        if factor not in self._found:
            counts = materialize(df.groupBy(factor.column).agg(F.count("*").alias("n")))
            self.of(factor, counts)
            release(counts)
        return self._found[factor]

    def lookup(self, factor: Factor, table: DataFrame, *expressions: str) -> Lookup:
        """Like :meth:`Factor.lookup`, but attach hot keys if the table can't be broadcast."""
        lookup = factor.lookup(table, *expressions)
        return (
            lookup
            if fits_broadcast(lookup.table)
            else replace(lookup, hot=self.of(factor, table))
        )


def add_factor_columns(df: DataFrame, factors: Iterable[Factor]) -> DataFrame:
    """Add any missing calendar columns required by ``factors``, deriving them from ``ts``."""
    existing_cols = set(df.columns)
    missing = [
        f for f in factors if f.column in GRAINS and f.column not in existing_cols
    ]
    new_cols = {
        f.column: GRAINS[f.column](to_local_seconds(F.col("ts"), f.zone))
        for f in missing
    }
    return df.withColumns(new_cols) if new_cols else df


def aggregate_by_level(
    df: DataFrame, exprs_by_factor: Mapping[Factor, Sequence[str]]
) -> dict[Factor, DataFrame]:
    """Count rows and sum SQL expressions by level, for several factors in a single pass.

    Returns a materialized table per factor with its column, ``n``, ``sum_0``, ``sum_1`` and so on.
    Every factor must have the same number of expressions. ``df`` is evaluated only once.
    """
    factors = list(exprs_by_factor)
    df = add_factor_columns(df, factors)
    aggs = build_count_and_sum_aggs(
        [
            _select_expr_by_factor(exprs)
            for exprs in zip(*exprs_by_factor.values(), strict=True)
        ]
    )
    if len(factors) == 1:
        return {factors[0]: materialize(df.groupBy(factors[0].column).agg(*aggs))}

    factor_indices = list(range(len(factors)))
    level_cols = [
        F.expr(f"if(_factor = {i}, {factor.column}, NULL) AS {factor.column}")
        for i, factor in enumerate(factors)
    ]
    exploded = df.withColumn("_factor", F.explode(F.lit(factor_indices)))
    partitions = materialize_partitions(
        exploded.groupBy("_factor", *level_cols).agg(*aggs), "_factor", factor_indices
    )
    return {
        factor: partition.drop(*(other.column for other in factors if other != factor))
        for factor, partition in zip(factors, partitions)
    }


def build_count_and_sum_aggs(expressions: Sequence[str]) -> list[Column]:
    """Build the row count ``n`` and one ``sum_<i>`` aggregate per SQL expression."""
    sums = (F.expr(f"sum({expr}) AS sum_{i}") for i, expr in enumerate(expressions))
    return [F.expr("count(*) AS n"), *sums]


def _select_expr_by_factor(expressions: Sequence[str]) -> str:
    """Build SQL that selects the expression matching an exploded row's ``_factor`` index."""
    if len(set(expressions)) == 1:
        return expressions[0]
    cases = " ".join(f"WHEN {i} THEN {expr}" for i, expr in enumerate(expressions))
    return f"CASE _factor {cases} END"
