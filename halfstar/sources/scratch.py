"""Intermediate tables in the cluster's shared checkpoint directory.

Writing to Parquet truncates lineage. The resulting tables survive executor loss, support column
pruning, and provide accurate size statistics for join strategy selection.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StringType, StructType

from halfstar.session import holding_setting
from halfstar.sources.files import Location, TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Maximum number of buckets a task writes concurrently, and the row group size buffered for each.
MAX_OPEN_BUCKETS = 128
FANOUT_ROW_GROUP_BYTES = 2 * 1024 * 1024

_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()
_scope: ContextVar[list[TemporaryFolder]] = ContextVar("scratch_scope")


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to the system temp directory."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """Create a shared directory, deleted on scope exit or, outside a scope, on application exit."""
    scratch_dir = TemporaryFolder.create(
        Location(spark, get_scratch_root(spark)), f"halfstar-{purpose}"
    )
    _scope.get([]).append(scratch_dir)
    return scratch_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit. Results must be consumed or saved by then."""
    scratch_dirs: list[TemporaryFolder] = []
    token = _scope.set(scratch_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each action in the block completes.

    Otherwise they remain until garbage collection, so a multi-step job needs disk space for all of
    its shuffles at once. Steps that materialize their result don't need those files again.
    """
    with holding_setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
        yield


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Location:
    """Return a job's output location: ``output_dir`` if given, else a new scratch directory."""
    return (
        create_scratch_folder(spark, "output")
        if output_dir is None
        else Location(spark, output_dir)
    )


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute ``rows`` once, write them to scratch storage and read them back."""
    spark = rows.sparkSession
    scratch_dir = create_scratch_folder(spark, "table")
    _build_writer(rows).parquet(scratch_dir.path, compression=compression)
    materialized_df = spark.read.schema(rows.schema).parquet(scratch_dir.path)
    _folders[materialized_df] = scratch_dir
    return materialized_df


def materialize_partitions(
    rows: DataFrame, partition_col: str, partition_values: Iterable[int]
) -> list[DataFrame]:
    """Materialize ``rows`` once and return a DataFrame for each given partition value."""
    spark = rows.sparkSession
    scratch_dir = create_scratch_folder(spark, "table")
    _build_writer(rows).partitionBy(partition_col).parquet(scratch_dir.path)
    schema = StructType([field for field in rows.schema if field.name != partition_col])
    partition_dfs = []
    for value in partition_values:
        partition_dir = scratch_dir.subfolder(f"{partition_col}={value}")
        partition_dfs.append(spark.read.schema(schema).parquet(partition_dir.path))
        _folders[partition_dfs[-1]] = partition_dir
    return partition_dfs


def materialize_buckets(rows: DataFrame, bucket_col: str, count: int) -> DataFrame:
    """Materialize rows already in ``count`` partitions by ``bucket_col`` as a bucketed table.

    Grouping or joining the result by that column doesn't shuffle it.
    """
    return _save_buckets(
        rows.sparkSession, _build_writer(rows).bucketBy(count, bucket_col)
    )


def bucket_and_materialize(rows: DataFrame, bucket_col: str, count: int) -> DataFrame:
    """Like :func:`materialize_buckets`, but for input with arbitrary partitioning.

    For small bucket counts, each task writes directly to every bucket, which takes a fraction of
    the disk space of a shuffle. The required config would interfere with concurrent writes in other
    threads, so it is set in an isolated session.
    """
    if count > MAX_OPEN_BUCKETS:
        return materialize_buckets(
            rows.repartition(count, bucket_col), bucket_col, count
        )
    spark = rows.sparkSession
    view_name = f"halfstar_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            isolated_session.conf.set(name, value)
    isolated_session.conf.set(OPEN_FILES_SETTING, str(count + 1))
    rows.createGlobalTempView(view_name)
    try:
        writer = _build_writer(
            isolated_session.table(
                f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
            )
        )
        writer = writer.option("parquet.block.size", FANOUT_ROW_GROUP_BYTES)
        return _save_buckets(spark, writer.bucketBy(count, bucket_col))
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _save_buckets(spark: SparkSession, writer: DataFrameWriter) -> DataFrame:
    table_name = f"halfstar_{uuid.uuid4().hex}"
    scratch_dir = create_scratch_folder(spark, "buckets")
    writer.saveAsTable(
        table_name, "parquet", path=scratch_dir.qualified(), compression="zstd"
    )
    bucketed_df = spark.table(table_name)
    spark.sql(
        f"DROP TABLE {table_name}"
    )  # Drops only the catalog entry, which the scan no longer needs
    _folders[bucketed_df] = scratch_dir
    return bucketed_df


def release(*dfs: DataFrame) -> None:
    """Delete the scratch files of materialized DataFrames early. Other DataFrames are ignored."""
    for df in dfs:
        scratch_dir = _folders.pop(df, None)
        if scratch_dir is not None:
            scratch_dir.remove()


def _build_writer(rows: DataFrame) -> DataFrameWriter:
    """Build a writer that dictionary-encodes only string columns and ``rating``.

    Dictionary encoding benefits text but only slows down writes of IDs and sums.
    """
    options = {
        f"parquet.enable.dictionary#{field.name}": "true"
        for field in rows.schema
        if isinstance(field.dataType, StringType) or field.name == "rating"
    }
    options["parquet.enable.dictionary"] = "false"
    options["mapreduce.fileoutputcommitter.marksuccessfuljobs"] = "false"
    return rows.write.mode("append").options(**options)
