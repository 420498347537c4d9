"""Catalog tables bucketed by a join key, so later joins on that key avoid a shuffle.

A bucketed join runs one task per bucket, and Spark can't split a skewed bucket. Rows with hot keys
are therefore stored in separate unbucketed files, and their few matching lookup rows are
broadcast.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.partitioning import HotKeys
from halfstar.session import get_shuffle_partitions
from halfstar.sources.files import Location
from halfstar.sources.stored import SNAPSHOT_LABEL, VersionLog

# Spark's own limit.
MAX_BUCKETS = 100_000


@dataclass(frozen=True)
class BucketedRows:
    """Rows in ``count`` buckets (``filed``), plus unbucketed rows with ``hot`` keys (``apart``)."""

    count: int
    hot: HotKeys
    filed: DataFrame
    apart: DataFrame | None

    @property
    def rows(self) -> DataFrame:
        return self.filed if self.apart is None else self.filed.unionByName(self.apart)

    def lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Left join a lookup table with one row per key. Null keys never match.

        The left side is never shuffled, and neither is a lookup table with matching buckets.
        """
        join_keys = list(self.hot.key)
        joined_df = self.filed.join(lookup_df, join_keys, "left")
        if self.apart is None:
            return joined_df
        hot_lookup_df = F.broadcast(
            lookup_df.filter(self.hot.pieces() > 1)
        )  # One row per hot key
        return joined_df.unionByName(self.apart.join(hot_lookup_df, join_keys, "left"))


class BucketedTable:
    """A table bucketed and sorted by ``column``, and fully replaced on each write.

    Only the data files and commit log entry need to persist. Reading registers the table in the
    session catalog if it is missing, so no metastore is needed.
    """

    def __init__(self, location: Location, column: str) -> None:
        self.location, self.column = location, column
        self._versions = VersionLog(location)

    def exists(self) -> bool:
        return self._versions.count() > 0

    def replace(
        self, df: DataFrame, count: int | None = None, hot: HotKeys | None = None
    ) -> BucketedRows:
        """Write ``df`` into ``count`` buckets, by default one per shuffle partition.

        Spark ignores bucketing if the session has more shuffle partitions than buckets. If ``hot``
        is omitted, detecting hot keys takes an extra pass.
        """
        count = count or min(get_shuffle_partitions(df.sparkSession), MAX_BUCKETS)
        return self._write(df, count, hot or HotKeys.in_rows(df, [[self.column]])[0])

    def replace_to_match(
        self, lookup_df: DataFrame, bucketed_rows: BucketedRows
    ) -> DataFrame:
        """Write a lookup table with one row per key, bucketed to match ``bucketed_rows``."""
        return self._write(
            lookup_df, bucketed_rows.count, HotKeys([self.column], {})
        ).filed

    def read_or_build(self, build_fn: Callable[[], DataFrame]) -> BucketedRows:
        """Read the table, building it first if no committed version exists."""
        return self.read() if self.exists() else self.replace(build_fn())

    def read(self) -> BucketedRows:
        """Read the latest committed version."""
        spark, (_, version_dir, metadata) = self.location.spark, self._versions.newest()
        path = (
            (version_dir / "filed").qualified().replace("\\", r"\\").replace("'", r"\'")
        )
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {metadata["table"]} ({metadata["columns"]}) USING parquet
            CLUSTERED BY (`{self.column}`) SORTED BY (`{self.column}`) INTO {metadata["count"]} BUCKETS
            LOCATION '{path}'"""
        )
        hot = HotKeys([self.column], dict(metadata["hot"]))
        hot_df = None
        if hot.digests:
            hot_df = spark.read.schema(metadata["columns"]).parquet(
                (version_dir / "apart").path
            )
        return BucketedRows(
            metadata["count"], hot, spark.table(metadata["table"]), hot_df
        )

    def _write(self, df: DataFrame, count: int, hot: HotKeys) -> BucketedRows:
        version_dir = self._versions.begin(SNAPSHOT_LABEL)
        table_name = f"halfstar_{uuid.uuid4().hex}"
        # Repartition so each task holds exactly one bucket, producing one file per bucket.
        repartitioned_df = df.filter(hot.pieces() == 1).repartition(count, self.column)
        writer = repartitioned_df.write.bucketBy(count, self.column).sortBy(self.column)
        writer.saveAsTable(
            table_name, "parquet", path=(version_dir / "filed").qualified()
        )
        if hot.digests:
            df.filter(hot.pieces() > 1).write.parquet((version_dir / "apart").path)
        metadata = {
            "table": table_name,
            "columns": df.schema.toNullable().toDDL(),
            "count": count,
        }
        VersionLog.commit(version_dir, {**metadata, "hot": list(hot.digests.items())})
        return self.read()
