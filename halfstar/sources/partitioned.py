"""Partitioned Parquet tables that support incremental batch writes.

Each batch is merged with the partitions it affects, and only those are rewritten. They are written
to a new directory and then recorded in the commit log, so writes are atomic and a replayed batch
is detected by its label. Partition pruning is left to Spark.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from posixpath import basename
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from halfstar.operators.joins import union_all
from halfstar.operators.partitioning import choose_num_partitions, prepare_for_join
from halfstar.session import get_shuffle_partitions
from halfstar.sources.files import Location
from halfstar.sources.scratch import materialize, release
from halfstar.sources.stored import SNAPSHOT_LABEL, VersionLog

# Data files are stored under ``rows/write=<name>/part=<number>``.
WRITE, PART = "write", "part"

MAX_PARTITIONS = 4_096

# By default, a hash-partitioned table has one partition per this many shuffle partitions.
SHUFFLE_PARTITIONS_PER_PART = 8

# A merge subdivides the partitions into this many splits per task to balance the load.
PIECES_PER_TASK = 4


class PartitionSpec(NamedTuple):
    """Assigns each row to partition ``number`` modulo ``count``. The first write fixes ``count``.

    Set ``rows_per_task`` when rows take far more space in writer memory than when compressed.
    """

    number: Column
    count: int | None = None
    rows_per_task: int | None = None


def partition_by_hash(*key: str, count: int | None = None) -> PartitionSpec:
    """Partition evenly by a hash of ``key``, for tables without a date column."""
    return PartitionSpec(F.xxhash64(*key), count)


def partition_by_period(
    date_col: Column, days: int = 1, rows_per_task: int | None = None
) -> PartitionSpec:
    """Partition into periods of ``days`` days, so late-arriving rows only affect their period."""
    return PartitionSpec(
        F.floor(F.unix_date(date_col) / days), MAX_PARTITIONS, rows_per_task
    )


class PartitionedTable:
    """Base class for tables with partition-level writes."""

    def __init__(
        self, location: Location, partition_spec: PartitionSpec | None = None
    ) -> None:
        self.location = location
        self.versions = VersionLog(location)
        self._partitioning = partition_spec or PartitionSpec(F.lit(0), 1)

    def exists(self) -> bool:
        return self.versions.count() > 0

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return self.versions.labelled(label) is not None

    def last_label(self) -> str | None:
        """Return the label of the latest committed write, if any."""
        return self.versions.newest().facts["label"] if self.exists() else None

    def read(self) -> DataFrame:
        """Read the latest committed version. The result remains valid after later writes."""
        return self._scan(self.versions.newest().facts).drop(WRITE, PART)

    def written(self, label: str) -> DataFrame:
        """Read the partitions produced by the write with this label."""
        version = self.versions.labelled(label)
        if version is None:
            raise FileNotFoundError(
                f"no complete write {label!r} at {self.location.path}"
            )
        write_filter = F.col(WRITE) == version.folder.name
        return self._scan(version.facts).filter(write_filter).drop(WRITE, PART)

    def near(self, df: DataFrame) -> DataFrame:
        """Read only the stored partitions that the rows in ``df`` map to."""
        if not self.exists():
            return df.limit(0)
        metadata = self.versions.newest().facts
        stored_df = self._scan(metadata)
        if metadata["count"] > 1:
            common_fields = [
                field for field in stored_df.schema if field.name in df.columns
            ]
            cast_df = df.select(
                *(F.col(field.name).cast(field.dataType) for field in common_fields)
            )
            affected_parts = (
                cast_df.select(self._part(metadata["count"])).distinct().collect()
            )
            stored_df = stored_df.filter(
                F.col(PART).isin([part for (part,) in affected_parts])
            )
        return stored_df.drop(WRITE, PART)

    def unused_folders(self) -> list[Location]:
        """List partition directories superseded by later writes, which the owner may delete."""
        root = self.location / "rows"
        active_dirs = set(self.versions.newest().facts["folders"])
        version_dirs = (
            self.versions.at(number).folder for number in range(self.versions.count())
        )
        return [
            root / name
            for version_dir in version_dirs
            for name in self._folders(version_dir)
            if name not in active_dirs
        ]

    def _write(
        self,
        df: DataFrame,
        label: str,
        stays: Callable[[bool], bool],
        shuffle_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Commit ``df``, retaining each existing partition for which ``stays(affected)`` is true.

        A partition is affected if ``df`` has rows in it. ``shuffle_fn`` overrides the default
        shuffle that co-locates each partition's rows.
        """
        previous_metadata = (
            self.versions.newest().facts if self.exists() else self._blank()
        )
        version_dir = self.versions.begin(label)
        count = previous_metadata["count"]
        with_part_df = df.withColumn(PART, self._part(count))
        if shuffle_fn is not None:
            output_df = shuffle_fn(with_part_df)
        elif rows_per_task := self._partitioning.rows_per_task:
            with_part_df = materialize(with_part_df)
            salt = F.xxhash64(
                *(name for name, dtype in with_part_df.dtypes if dtype != "binary")
            )
            output_df = with_part_df.repartitionByRange(
                choose_num_partitions(with_part_df, rows_per_task), PART, salt
            )
        else:
            output_df = (
                with_part_df.hint("rebalance", PART) if count > 1 else with_part_df
            )
        output_df.write.partitionBy(PART).parquet(
            f"{self.location.path}/rows/{WRITE}={version_dir.name}"
        )
        release(with_part_df)
        new_dirs = self._folders(version_dir)
        affected_parts = set(map(basename, new_dirs))
        retained_dirs = [
            name
            for name in previous_metadata["folders"]
            if stays(basename(name) in affected_parts)
        ]
        metadata = {"label": label, "schema": df.schema.jsonValue(), "count": count}
        VersionLog.commit(
            version_dir.make_folder(), {**metadata, "folders": retained_dirs + new_dirs}
        )

    def _blank(self) -> dict:
        default_count = (
            get_shuffle_partitions(self.location.spark) // SHUFFLE_PARTITIONS_PER_PART
        )
        count = self._partitioning.count or default_count or 1
        return {"count": min(count, MAX_PARTITIONS), "folders": []}

    def _folders(self, version_dir: Location) -> list[str]:
        write_dir = f"{WRITE}={version_dir.name}"
        return [
            f"{write_dir}/{part}"
            for part in (self.location / "rows" / write_dir).names(f"{PART}=*")
        ]

    def _part(self, count: int) -> Column:
        partition_expr = self._partitioning.number if count > 1 else F.lit(0)
        return F.coalesce(F.pmod(partition_expr, count), F.lit(0)).cast("int")

    def _scan(self, metadata: dict) -> DataFrame:
        root = self.location / "rows"
        schema = (
            StructType.fromJson(metadata["schema"])
            .add(WRITE, "string")
            .add(PART, "integer")
        )
        reader = root.spark.read.schema(schema).option("basePath", root.path)
        return reader.parquet(*((root / name).path for name in metadata["folders"]))


class AppendTable(PartitionedTable):
    """An append-only table where each labelled batch is written at most once."""

    def append(self, df: DataFrame, label: str) -> None:
        """Append a batch, unless its label has already been committed."""
        if not self.has(label):
            self._write(df, label, stays=lambda affected: True)


class KeyedTable(PartitionedTable):
    """A table with one row per key, hash-partitioned on the key by default.

    Keys must be non-null and unique within each write. A key must map to the same partition
    across all writes.
    """

    def __init__(
        self,
        location: Location,
        key: Sequence[str],
        partition_spec: PartitionSpec | None = None,
    ) -> None:
        super().__init__(location, partition_spec or partition_by_hash(*key))
        self.key = list(key)

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and read it back."""
        self._write(df, SNAPSHOT_LABEL, stays=lambda affected: False)
        return self.read()

    def read_or_build(self, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, building it first if no committed version exists."""
        return self.read() if self.exists() else self.replace(build_fn())

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Upsert ``df``, replacing stored rows with the same key. Idempotent per label."""
        label = label or f"upsert-{self.versions.count()}"
        if self.has(label):
            return
        if self.exists():
            updates_df = prepare_for_join(df)
            unchanged_df = self._spread(self.near(updates_df)).join(
                updates_df, self.key, "anti"
            )
            df = union_all([unchanged_df, updates_df])
        self._write(df, label, stays=lambda affected: not affected)

    def keep_highest(self, df: DataFrame, order_cols: Sequence[str]) -> None:
        """Merge ``df`` with the stored rows, keeping the highest-ranked row per key.

        ``df`` may contain duplicate keys. ``order_cols`` lists all non-key columns in comparison
        order. A single shuffle handles both partitioning and deduplication.
        """
        if self.exists():
            df = prepare_for_join(df)
            df = union_all([self.near(df), df])

        def deduplicate(with_part_df: DataFrame) -> DataFrame:
            num_tasks = choose_num_partitions(with_part_df)
            num_parts = with_part_df.select(PART).distinct().count()
            splits_per_part = math.ceil(PIECES_PER_TASK * num_tasks / max(num_parts, 1))
            split_df = with_part_df.withColumn(
                "_piece", F.pmod(F.hash(*self.key), splits_per_part)
            )
            grouped = split_df.repartition(num_tasks, PART, "_piece").groupBy(
                PART, "_piece", *self.key
            )
            deduplicated_df = grouped.agg(F.max(F.struct(*order_cols)).alias("_best"))
            return deduplicated_df.select(*self.key, "_best.*", PART)

        label = f"upsert-{self.versions.count()}"
        self._write(
            df.select(*self.key, *order_cols),
            label,
            lambda affected: not affected,
            deduplicate,
        )

    def add(self, deltas_df: DataFrame, label: str) -> None:
        """Increment stored counts and sums by ``deltas_df`` (one row per key), once per label."""
        self.upsert(self.totals_with(deltas_df), label)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in ``df``, projected to the columns of ``df``.

        Columns missing from the table are filled with nulls.
        """
        stored_df = self._spread(self.near(df))
        matched_df = stored_df.join(
            df.select(*self.key).distinct(), self.key, "left_semi"
        )
        return union_all([matched_df, df.limit(0)]).select(*df.columns)

    def totals_with(
        self, deltas_df: DataFrame, **agg_fns: Callable[[str], Column]
    ) -> DataFrame:
        """Aggregate ``deltas_df`` (one row per key) with the matching stored rows, by column name.

        Columns are summed unless ``agg_fns`` specifies a different aggregate function.
        """
        deltas_df = prepare_for_join(
            deltas_df
        )  # Let Spark broadcast a small key set instead of shuffling the table
        value_cols = [name for name in deltas_df.columns if name not in self.key]
        agg_exprs = [agg_fns.get(name, F.sum)(name).alias(name) for name in value_cols]
        combined_df = self._spread(self.matching(deltas_df).unionByName(deltas_df))
        return combined_df.groupBy(*self.key).agg(*agg_exprs)

    def _spread(self, df: DataFrame) -> DataFrame:
        """Repartition by key before a join or aggregation to respect ``rows_per_task``, if set."""
        rows_per_task = self._partitioning.rows_per_task
        return (
            df.repartition(choose_num_partitions(df, rows_per_task), *self.key)
            if rows_per_task
            else df
        )
