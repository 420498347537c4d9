"""Estimate table sizes, detect key skew and balance rows across partitions."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from halfstar.operators.sketches import MAX_FREQUENT_VALUES, find_frequent_values
from halfstar.session import get_shuffle_partitions
from halfstar.sources.scratch import materialize

# Higher than Spark's default, which has to allow for inaccurate size estimates. Lookup tables here
# are materialized and measured.
MAX_BROADCAST_BYTES = 32 * 1024 * 1024

# The driver holds a broadcast table uncompressed, at many times its size on disk. Tables above the
# first limit therefore also have their in-memory size measured, which must stay within the second.
SAFE_BROADCAST_BYTES = 4 * 1024 * 1024
MAX_IN_MEMORY_BYTES = 64 * 1024 * 1024
WORD_BYTES = 8

# Inside many_lookups(), the broadcast row limit fits all dates or genres but not a large catalogue.
# The size above which tables are measured is also reduced, by the divisor below.
MAX_REPEATED_LOOKUP_ROWS = 50_000
REPEATED_LOOKUP_SIZE_DIVISOR = 16

# Target row count for a task that sorts or groups narrow rows, and the minimum worth its overhead.
ROWS_PER_TASK = 2_000_000
MIN_ROWS_PER_TASK = 10_000

# A key is hot if it would fill half of an average shuffle partition. It is split into salt buckets
# of at most an eighth of a partition.
HOT_KEYS_PER_PARTITION = 2
SALT_BUCKETS_PER_PARTITION = 8

# Spark doesn't split files below the first size, but expensive work justifies a task at the second.
MIN_SPLIT_BYTES = 4 * 1024 * 1024
MIN_BYTES_PER_TASK = 256 * 1024
ROWS_PER_CHUNK = 256

# Above this size, an input has so many splits that few rows with the same key share a split.
MANY_SPLITS_BYTES = 1024**3

# Chunk size for distributing the copies of a single row across tasks.
COPIES_PER_TASK = 1_000_000

_memory_size_cache: WeakKeyDictionary[DataFrame, tuple[int, int]] = WeakKeyDictionary()
_many_lookups: ContextVar[bool] = ContextVar("many_lookups", default=False)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for ``rows``, which for a scan is based on its file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold, or ``MAX_BROADCAST_BYTES`` if it is not set."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None) is None:
        return MAX_BROADCAST_BYTES
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_within_broadcast_threshold(table: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``table`` is within the broadcast threshold."""
    return estimate_size_bytes(table) <= get_broadcast_threshold(table.sparkSession)


@contextmanager
def many_lookups() -> Iterator[None]:
    """Limit the row count of broadcast tables for joins planned inside this context.

    Every action builds its own copy of a broadcast table on the driver. A job that joins the items
    dozens of times, some of them concurrently, needs a tighter limit than a single join.
    """
    token = _many_lookups.set(True)
    try:
        yield
    finally:
        _many_lookups.reset(token)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether ``table`` is small enough to broadcast, both on disk and in memory."""
    if not is_within_broadcast_threshold(table):
        return False
    if _is_safe_to_broadcast(table):
        return True
    n_rows, n_bytes = measure_memory_size(table)
    if _many_lookups.get() and n_rows > MAX_REPEATED_LOOKUP_ROWS:
        return False
    return n_bytes <= MAX_IN_MEMORY_BYTES


def _is_safe_to_broadcast(table: DataFrame) -> bool:
    limit = SAFE_BROADCAST_BYTES // (
        REPEATED_LOOKUP_SIZE_DIVISOR if _many_lookups.get() else 1
    )
    return estimate_size_bytes(table) <= min(
        limit, get_broadcast_threshold(table.sparkSession)
    )


def measure_memory_size(table: DataFrame) -> tuple[int, int]:
    """Compute the row count and approximate in-memory bytes of ``table`` in a single pass."""
    if table not in _memory_size_cache:
        rows = table.select(F.struct("*").alias("row"))
        n_rows, n_bytes = rows.agg(
            F.count("*"), F.sum(_estimate_value_bytes(F.col("row"), table.schema))
        ).first()
        _memory_size_cache[table] = n_rows, n_bytes or 0
    return _memory_size_cache[table]


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size as one word, plus content and a header for variable-length types."""
    word_bytes = F.lit(WORD_BYTES).cast("long")
    if isinstance(kind, StructType):
        content_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            word_bytes,
        )
    elif isinstance(kind, ArrayType):
        content_bytes = F.aggregate(
            value,
            word_bytes,
            lambda total, x: total + _estimate_value_bytes(x, kind.elementType),
        )
    elif isinstance(kind, MapType):
        key_bytes = _estimate_value_bytes(F.map_keys(value), ArrayType(kind.keyType))
        content_bytes = key_bytes + _estimate_value_bytes(
            F.map_values(value), ArrayType(kind.valueType)
        )
    elif isinstance(kind, (StringType, BinaryType)):
        content_bytes = F.octet_length(value)
    else:
        return word_bytes
    return word_bytes + F.coalesce(content_bytes, F.lit(0))


def is_large(rows: DataFrame) -> bool:
    """Return whether the source tables of ``rows`` together exceed the broadcast threshold."""
    scans = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(scans.apply(i).stats().sizeInBytes())) for i in range(scans.size())
    )
    return sum(sizes) > get_broadcast_threshold(rows.sparkSession)


def choose_num_partitions(rows: DataFrame, rows_per_task: int | None = None) -> int:
    """Choose a partition count that uses the available cores and bounds the rows per task.

    Adaptive execution sizes tasks by compressed bytes, which are a poor proxy for memory use.
    """
    n_rows = rows.count()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    min_partitions = math.ceil(n_rows / (rows_per_task or ROWS_PER_TASK))
    return max(min_partitions, min(cores, n_rows // MIN_ROWS_PER_TASK), 1)


def has_many_splits(rows: DataFrame) -> bool:
    """Return whether ``rows`` is so large that each input split holds few rows per key."""
    return estimate_size_bytes(rows) > MANY_SPLITS_BYTES


def prepare_for_join(table: DataFrame) -> DataFrame:
    """Materialize an aggregate to get its size before a join, unless it is safe to broadcast."""
    return table if _is_safe_to_broadcast(table) else materialize(table)


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer splits than cores, ahead of expensive per-row work.

    Rows are shuffled in contiguous chunks, which preserves file locality and avoids a sort.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size = estimate_size_bytes(rows)
    n_partitions = min(cores, size // MIN_BYTES_PER_TASK)
    if size >= cores * MIN_SPLIT_BYTES or n_partitions < 2 * max(
        len(rows.inputFiles()), 1
    ):
        return rows
    return rows.repartition(
        n_partitions, F.expr(f"monotonically_increasing_id() DIV {ROWS_PER_CHUNK}")
    )


def build_partitioned_writer(rows: DataFrame, *columns: str) -> DataFrameWriter:
    """Return a writer partitioned by ``columns`` that avoids producing many small files.

    Each task writes one file per partition value it holds, so a large input is rebalanced first.
    Adaptive execution splits partitions that are too large for one task.
    """
    if not columns:
        return rows.write
    if has_many_splits(rows):
        rows = rows.hint("rebalance", *columns)
    return rows.write.partitionBy(*columns)


@dataclass(frozen=True)
class HotKeys:
    """The values of the ``key`` columns that are too frequent for one task. Null counts as a value.

    ``digests`` maps each salt bucket count to the hashes of the keys that use it.
    """

    key: Sequence[str]
    digests: Mapping[int, Sequence[int]]

    @classmethod
    def in_rows(cls, rows: DataFrame, keys: Sequence[Sequence[str]]) -> list[HotKeys]:
        """Detect hot values of several keys in one pass, with fixed-size frequent-item sketches."""
        partitions = get_shuffle_partitions(rows.sparkSession)
        max_hot_keys = min(HOT_KEYS_PER_PARTITION * partitions, MAX_FREQUENT_VALUES)
        hash_exprs = {f"key_{i}": _key_hash_sql(key) for i, key in enumerate(keys)}
        summary = find_frequent_values(rows, hash_exprs, max_hot_keys).collect()
        total, *key_counts = summary[0] if summary else (0, *[[]] * len(keys))
        return [
            cls._of(key, counts, total, partitions)
            for key, counts in zip(keys, key_counts)
        ]

    @classmethod
    def in_counts(cls, counts: DataFrame, key: Sequence[str]) -> HotKeys:
        """Detect hot keys from a table with each key's row count in ``n``."""
        partitions = get_shuffle_partitions(counts.sparkSession)
        total = counts.agg(F.sum("n")).first()[0] or 0
        candidates = counts.filter(
            F.col("n") > total // (HOT_KEYS_PER_PARTITION * partitions)
        )
        return cls._of(
            key,
            candidates.selectExpr(_key_hash_sql(key), "n").collect(),
            total,
            partitions,
        )

    @classmethod
    def _of(
        cls, key: Sequence[str], counts: Iterable, total: int, partitions: int
    ) -> HotKeys:
        digests = defaultdict(list)
        for digest, count in counts:
            if count > math.ceil(total / (HOT_KEYS_PER_PARTITION * partitions)):
                min_buckets = SALT_BUCKETS_PER_PARTITION * partitions * count / total
                digests[2 ** math.ceil(math.log2(min_buckets))].append(digest)
        return cls(key, dict(digests))

    def pieces(self) -> Column:
        """Return the number of salt buckets for the row's key, which is 1 unless the key is hot."""
        buckets_expr = F.lit(1)
        for n_buckets, digests in self.digests.items():
            digests_sql = ", ".join(f"{digest}L" for digest in digests)
            buckets_expr = F.when(
                F.expr(f"{_key_hash_sql(self.key)} IN ({digests_sql})"), n_buckets
            ).otherwise(buckets_expr)
        return buckets_expr

    def salt(self, rows: DataFrame) -> Column:
        """Return the index of the row's salt bucket.

        It is derived from the row's ids and input partition, which spreads even exact duplicates.
        Unlike a random salt, it is deterministic across task retries.
        """
        id_cols = [name for name in rows.columns if name.endswith("_id")]
        row_hash = F.hash(F.lit(0), *id_cols).cast("long") + F.spark_partition_id()
        return F.pmod(row_hash, self.pieces())

    def bring_together(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` by key, salting hot keys to spread them across partitions."""
        return rows.repartition(*self.key, *([self.salt(rows)] if self.digests else []))

    def per_key(
        self,
        rows: DataFrame,
        partitions: int,
        aggregate: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply a per-key aggregation whose aggregates are larger than their input rows.

        Raw rows are shuffled instead of partial aggregates. Only the few hot keys are aggregated
        before the shuffle.
        """
        if not self.digests:
            return aggregate(rows.repartition(partitions, *self.key))
        is_hot = self.pieces() > 1
        non_hot_result = aggregate(
            rows.filter(~is_hot).repartition(partitions, *self.key)
        )
        return non_hot_result.unionByName(aggregate(rows.filter(is_hot)))


def _key_hash_sql(key: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{name}`' for name in key)})"


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, spreading the work across tasks, and drop the column."""
    count = F.col(count_col)
    chunk_starts = F.sequence(F.lit(0), count - 1, F.lit(COPIES_PER_TASK))
    chunks = rows.filter(count > 0).withColumn("_start", F.explode(chunk_starts))
    chunk_size = F.least(count - F.col("_start"), F.lit(COPIES_PER_TASK))
    return (
        chunks.repartition(get_shuffle_partitions(rows.sparkSession))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), chunk_size)))
        .drop(count_col, "_start", "_copy")
    )
