"""Shared streaming helpers for reading the feed and checkpointing.

Each micro-batch is passed to a handler with a label that identifies it. Spark may rerun a batch
after a restart, but writes are idempotent because tables accept each label only once. All job
state lives in those tables, so the query itself has no state that could grow unbounded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from halfstar.sources.files import Location
from halfstar.sources.ledger import EventLedger
from halfstar.sources.scratch import scratch_scope
from halfstar.sources.tables import SCHEMAS

BatchHandler = Callable[[DataFrame, str], None]


def read_parquet_stream(
    spark: SparkSession, path: str, table_name: str, **options: str
) -> DataFrame:
    """Stream Parquet files recursively from ``path`` using the named table's schema.

    ``options`` are passed to Spark's file source, e.g. ``maxBytesPerTrigger``.
    """
    reader = spark.readStream.schema(SCHEMAS[table_name]).options(**options)
    return reader.parquet(path, recursiveFileLookup=True)


def start_foreach_batch(
    stream_df: DataFrame, handler: BatchHandler, output: Location
) -> StreamingQuery:
    """Start or resume a query that calls ``handler(batch_df, batch_label)`` per micro-batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch_df, f"batch-{batch_id}")

    return stream_df.writeStream.foreachBatch(process_batch).start(
        checkpointLocation=(output / "progress").path
    )


def start_event_query(
    feed_df: DataFrame, handler: BatchHandler, output: Location
) -> StreamingQuery:
    """Start a query that passes valid, deduplicated events to ``handler``, including late ones."""
    ledger = EventLedger(output / "ledger")
    return start_foreach_batch(
        feed_df,
        lambda batch_df, batch_label: handler(
            ledger.admit(batch_df, batch_label), batch_label
        ),
        output,
    )
