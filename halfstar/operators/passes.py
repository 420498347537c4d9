"""Repeatedly join the same ratings to effect tables and aggregate them by level.

Large ratings tables are bucketed once into user blocks and never shuffled again. User effects are
computed and stored in the user's block. Item effects are replicated to the blocks that rate the
item, and each block returns one partial sum for it, so hot items do not cause task skew.
"""

from __future__ import annotations

import threading
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from copy import copy

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators.factors import (
    USER,
    Factor,
    HotLevels,
    build_count_and_sum_aggs,
    aggregate_by_level,
    add_factor_columns,
)
from halfstar.operators.joins import Lookup, join_lookups, union_all
from halfstar.operators.partitioning import is_large, choose_num_partitions
from halfstar.session import holding_setting
from halfstar.sources.scratch import (
    bucket_and_materialize,
    freeing_shuffles,
    materialize,
    materialize_buckets,
    release,
)

BLOCK_COLUMN = "_block"
ROWS_PER_BLOCK = 4_000_000

# Candidate labels tried per block to find one that Spark hashes into each bucket.
NUM_LABEL_CANDIDATES = 64

# When enabled, Spark reshuffles tables that are partitioned by only a subset of the join keys.
REQUIRE_ALL_CLUSTER_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"

_active_blocked_runner: ContextVar[BlockedPassRunner | None] = ContextVar(
    "open_blocks", default=None
)


class PassRunner:
    """Run passes with plain joins. Set ``hot`` if the lookup tables were fitted on similar rows."""

    def __init__(self, rows: DataFrame, hot: HotLevels | None = None) -> None:
        self.rows, self.hot = rows, hot

    def lookup(self, factor: Factor, table: DataFrame, *expressions: str) -> Lookup:
        """Build a :meth:`join` lookup from SQL expressions over a table with one row per level."""
        build_lookup = Factor.lookup if self.hot is None else self.hot.lookup
        return build_lookup(factor, table, *expressions)

    def join(self, lookups: Iterable[Lookup]) -> DataFrame:
        """Join the lookup columns onto the rows."""
        return join_lookups(self.rows, lookups)

    def key(self, factor: Factor) -> list[str]:
        """Return the grouping columns for aggregating joined rows by the factor's levels."""
        return [factor.column]

    def store(self, table: DataFrame) -> DataFrame:
        """Materialize a table that was grouped by a :meth:`key`."""
        return materialize(table)

    def sums(
        self, lookups: Sequence[Lookup], exprs_by_factor: Mapping[Factor, Sequence[str]]
    ) -> dict[Factor, DataFrame]:
        """Join the lookups and aggregate per level, as in :func:`aggregate_by_level`."""
        joined_df = self.join(lookups) if lookups else self.rows
        shuffle_exprs = {
            f: exprs
            for f, exprs in exprs_by_factor.items()
            if BLOCK_COLUMN not in self.key(f)
        }
        sums = aggregate_by_level(joined_df, shuffle_exprs) if shuffle_exprs else {}
        for factor in exprs_by_factor.keys() - shuffle_exprs.keys():
            grouped = joined_df.groupBy(*self.key(factor))
            sums[factor] = self.store(
                grouped.agg(*build_count_and_sum_aggs(exprs_by_factor[factor]))
            )
        return {factor: sums[factor] for factor in exprs_by_factor}


class BlockedPassRunner(PassRunner):
    """Run passes over rows bucketed into user blocks.

    Hot users are salted across several blocks. If there are any, user effects are routed to blocks
    in the same way as item effects.
    """

    def __init__(self, rows: DataFrame, hot: HotLevels) -> None:
        hot_users = hot.in_rows(USER, rows)
        self._count = choose_num_partitions(rows, ROWS_PER_BLOCK)
        self._users_stay = not hot_users.digests
        self._routes: dict[Factor, DataFrame] = {}
        self._routing = threading.Lock()
        salt = F.lit(0) if self._users_stay else hot_users.salt(rows)
        block_index = F.pmod(F.xxhash64(USER.column, salt), self._count).cast("int")
        blocked_df = rows.withColumn(
            BLOCK_COLUMN,
            _find_block_labels(rows.sparkSession, self._count)[block_index],
        )
        self._stored = bucket_and_materialize(blocked_df, BLOCK_COLUMN, self._count)
        super().__init__(self._stored)

    def lookup(self, factor: Factor, table: DataFrame, *expressions: str) -> Lookup:
        if not factor.grows or factor.null_is_level:
            return super().lookup(factor, table, *expressions)
        join_keys = [BLOCK_COLUMN, factor.column]
        if BLOCK_COLUMN in table.columns:
            return Lookup(
                table.selectExpr(*join_keys, *expressions).hint("shuffle_hash"),
                join_keys,
            )
        routed_df = table.hint("merge").join(self._route(factor), factor.column)
        replicated_df = routed_df.withColumn(
            BLOCK_COLUMN, F.explode("_blocks")
        ).selectExpr(*join_keys, *expressions)
        return Lookup(
            replicated_df.repartition(self._count, BLOCK_COLUMN).hint("shuffle_hash"),
            join_keys,
        )

    def join(self, lookups: Iterable[Lookup]) -> DataFrame:
        joined_df, small_lookups = self.rows, []
        for lookup in lookups:
            if BLOCK_COLUMN in lookup.on:
                joined_df = lookup.join_to(joined_df)
            else:
                small_lookups.append(lookup)
        return join_lookups(joined_df, small_lookups)

    def key(self, factor: Factor) -> list[str]:
        return (
            [BLOCK_COLUMN, factor.column]
            if factor == USER and self._users_stay
            else [factor.column]
        )

    def store(self, table: DataFrame) -> DataFrame:
        if BLOCK_COLUMN in table.columns:
            return materialize_buckets(table, BLOCK_COLUMN, self._count)
        return materialize(table)

    def close(self) -> None:
        """Release the blocks and routing tables. Results materialized from them remain available."""
        release(self._stored, *self._routes.values())

    def _route(self, factor: Factor) -> DataFrame:
        """Return the cached routing table that maps each level to the blocks containing it."""
        with self._routing:
            if factor not in self._routes:
                blocks_by_level = (
                    self._stored.select(BLOCK_COLUMN, factor.column)
                    .distinct()
                    .groupBy(factor.column)
                )
                self._routes[factor] = materialize(
                    blocks_by_level.agg(F.collect_list(BLOCK_COLUMN).alias("_blocks"))
                )
        return self._routes[factor]


@contextmanager
def repeated_passes(
    rows: DataFrame, hot: HotLevels | None = None
) -> Iterator[PassRunner]:
    """Yield a runner suited to the size of ``rows``. Results must be materialized before exit."""
    spark, hot = rows.sparkSession, hot or HotLevels()
    if USER.column not in rows.columns or not is_large(rows):
        yield PassRunner(rows)
        return
    with freeing_shuffles(spark), holding_setting(
        spark, REQUIRE_ALL_CLUSTER_KEYS_CONF, "false"
    ):
        runner = BlockedPassRunner(rows, hot)
        token = _active_blocked_runner.set(runner)
        try:
            yield runner
        finally:
            _active_blocked_runner.reset(token)
            runner.close()


@contextmanager
def parts_in_blocks(
    factors: Iterable[Factor], *parts: DataFrame
) -> Iterator[list[DataFrame]]:
    """Yield ratings and levels for repeated passes: the union of ``parts``, then each part.

    Fitting and scoring on them neither shuffles ratings nor collects item effects to the driver.
    Results must be materialized before the context exits.
    """
    factors = list(factors)
    columns = dict.fromkeys(["rating", *(factor.column for factor in factors)])
    tagged_dfs = (
        add_factor_columns(part, factors).select(*columns, F.lit(index).alias("_part"))
        for index, part in enumerate(parts)
    )
    with repeated_passes(union_all(tagged_dfs)) as runner:
        part_dfs = (
            runner.rows.filter(F.col("_part") == index) for index in range(len(parts))
        )
        yield [df.drop("_part") for df in (runner.rows, *part_dfs)]


def get_pass_runner(rows: DataFrame, hot: HotLevels | None = None) -> PassRunner:
    """Return a runner, reusing the active :func:`repeated_passes` blocks for rows read from them."""
    active_runner = _active_blocked_runner.get()
    if active_runner is None or BLOCK_COLUMN not in rows.columns:
        return PassRunner(rows, hot)
    runner = copy(active_runner)
    runner.rows, runner.hot = rows, hot
    return runner


def get_block_columns(rows: DataFrame) -> list[str]:
    """Return the columns a projection of ``rows`` must keep to preserve any block partitioning."""
    return [BLOCK_COLUMN] if BLOCK_COLUMN in rows.columns else []


def _find_block_labels(spark: SparkSession, count: int) -> Column:
    """Return an array with one label per block, each hashing to a different bucket."""
    candidates_df = spark.range(NUM_LABEL_CANDIDATES * count).selectExpr(
        "int(id) AS label"
    )
    bucket_labels = (
        candidates_df.groupBy(F.pmod(F.hash("label"), count))
        .agg(F.min("label"))
        .collect()
    )
    return F.expr(
        f"array({', '.join(str(label) for _, label in sorted(bucket_labels))})"
    )
