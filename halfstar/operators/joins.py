"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.operators.partitioning import (
    HotKeys,
    fits_broadcast,
    is_within_broadcast_threshold,
    prepare_for_join,
)


@dataclass(frozen=True)
class Lookup:
    """A lookup table with at most one row per value of the join key ``on``.

    ``hot`` holds the hot keys of the left side of the join, if they are known.
    """

    table: DataFrame
    on: Sequence[str]
    null_matches_null: bool = False
    hot: HotKeys | None = None

    def join_to(self, rows: DataFrame) -> DataFrame:
        """Left-join the table to ``rows`` without salting. Assumes ``rows`` has no hot keys."""
        if not self.null_matches_null:
            return rows.join(self.table, list(self.on), "left")
        aliases = {name: f"_key_{name}" for name in self.on}
        conditions = [
            F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
        ]
        joined = rows.join(self.table.withColumnsRenamed(aliases), conditions, "left")
        return joined.drop(*aliases.values())


def lookup(rows: DataFrame, table: DataFrame, *on: str) -> DataFrame:
    """Left-join the non-key columns of ``table`` to ``rows``; they are null for unmatched rows."""
    return join_lookups(rows, [Lookup(table, on)])


def join_lookups(rows: DataFrame, lookups: Iterable[Lookup]) -> DataFrame:
    """Left-join several lookup tables to ``rows``, keeping every row exactly once.

    Tables are broadcast only if they are small enough. Larger tables use a shuffle join, with the
    hot keys of ``rows`` salted, and are joined first to keep the shuffled rows narrow. Detecting
    unknown hot keys takes an extra pass over the key columns, so ``rows`` should be cheap to scan.
    """
    lookups = list(lookups)
    broadcast_lookups, shuffle_lookups = [], []
    for spec in lookups:
        (broadcast_lookups if fits_broadcast(spec.table) else shuffle_lookups).append(
            spec
        )
    keys_to_profile = [spec.on for spec in shuffle_lookups if spec.hot is None]
    detected_hot_keys = iter(
        HotKeys.in_rows(rows, keys_to_profile) if keys_to_profile else []
    )

    joined = rows
    for spec in shuffle_lookups:
        hot_keys = spec.hot or next(detected_hot_keys)
        if is_within_broadcast_threshold(spec.table):
            # Force a sort-merge join: Spark checks only the compressed size and would broadcast.
            spec = replace(spec, table=spec.table.hint("merge"))
        joined = (
            _salted_join(joined, spec, hot_keys)
            if hot_keys.digests
            else spec.join_to(joined)
        )
    for spec in broadcast_lookups:
        joined = replace(spec, table=F.broadcast(spec.table)).join_to(joined)
    added_cols = [
        name for spec in lookups for name in spec.table.columns if name not in spec.on
    ]
    return joined.select(*rows.columns, *added_cols)


def _salted_join(rows: DataFrame, spec: Lookup, hot_keys: HotKeys) -> DataFrame:
    replicated = spec.table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), hot_keys.pieces() - 1))
    )
    salted = replace(spec, table=replicated, on=[*spec.on, "_salt"])
    return salted.join_to(rows.withColumn("_salt", hot_keys.salt(rows))).drop("_salt")


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match ``keys`` on all of its columns. ``keys`` must be distinct."""
    flagged = lookup(rows, keys.withColumn("_matched", F.lit(True)), *keys.columns)
    return flagged.filter("_matched").drop("_matched")


def enrich(rows: DataFrame, movies: DataFrame, *columns: str) -> DataFrame:
    """Add catalogue columns, by default title and genres. They are null for unmatched items."""
    return lookup(
        rows, movies.select("item_id", *(columns or ("title", "genres"))), "item_id"
    )


def flag_unseen(
    rows: DataFrame, known: DataFrame, columns: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Add a ``new_<column>`` flag per column, true where the value is absent from ``known``.

    Columns are checked independently, so their values need not occur in the same row. Null always
    counts as unseen unless ``null_safe`` is set. Only the unseen values are joined to ``rows``, as
    they are usually few enough to broadcast even when the known values are not.
    """
    lookups, flags = [], {}
    for name in columns:
        flag = f"new_{name}"
        sources = (known, False), (rows, True)
        values = union_all(
            df.select(name, F.lit(is_new).alias(flag)) for df, is_new in sources
        )
        unseen = (
            values.groupBy(name).agg(F.bool_and(flag).alias(flag)).filter(F.col(flag))
        )
        lookups.append(Lookup(prepare_for_join(unseen), [name], null_safe))
        flags[flag] = F.coalesce(flag, F.isnull(name) & F.lit(not null_safe))
    return join_lookups(rows, lookups).withColumns(flags)


def any_unseen(columns: Sequence[str]) -> Column:
    """Return a predicate for rows that :func:`flag_unseen` flagged in any of ``columns``."""
    return F.expr(" OR ".join(f"new_{name}" for name in columns))


def filter_known(
    rows: DataFrame, known: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rows whose values in ``columns`` each occur somewhere in ``known``."""
    return (
        flag_unseen(rows, known, columns)
        .filter(~any_unseen(columns))
        .select(*rows.columns)
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
