"""Backfill a streaming job by replaying stored data one delivery (batch of files) at a time."""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from halfstar.functions.calendar import unix_micros
from halfstar.operators.partitioning import (
    estimate_size_bytes,
    build_partitioned_writer,
)
from halfstar.session import run_concurrently
from halfstar.sources.files import Location
from halfstar.sources.stored import VersionLog
from halfstar.sources.tables import read_table
from halfstar.sources.text import escape_lines
from halfstar.streaming.runtime import read_parquet_stream

# Target about one input split per core in each delivery. Even small tables get multiple deliveries.
BYTES_PER_CORE = 128 * 1024 * 1024
MIN_DELIVERIES, MAX_DELIVERIES = 2, 100


class FeedJob(Protocol):
    """A streaming job that consumes the rating feed."""

    def start(self, feed_df: DataFrame) -> StreamingQuery:
        """Start the streaming query on the rating feed, resuming from the checkpoint."""

    def result(self) -> DataFrame:
        """Return the state as of the last completed batch."""


class Replay:
    """Stages deliveries in ``folder`` and moves them into its ``inbox`` one at a time.

    ``write_fn`` stages them as ``delivery=<number>`` partitions. It runs only once per folder, so
    an interrupted replay resumes with the remaining deliveries.
    """

    def __init__(self, folder: Location, write_fn: Callable[[Location], None]) -> None:
        self.inbox = (folder / "inbox").make_folder()
        version_log = VersionLog(folder)
        if not version_log.count():
            staging_folder = version_log.begin("waiting")
            write_fn(staging_folder)
            VersionLog.commit(staging_folder, {})
        self._waiting = version_log.newest().folder

    def deliver_next(self) -> bool:
        """Move the next delivery into the inbox. Return False if there was none to move."""
        pending = self._waiting.names("delivery=*")
        if pending:
            (self._waiting / pending[0]).move_to(self.inbox / pending[0])
        return bool(pending)


def replay_feed(data_dir: str, output: Location) -> Replay:
    """Create a replay of the stored rating feed in arrival order."""
    feed_df = read_table(output.spark, data_dir, "rating_feed")
    return _replay_in_order(
        feed_df, unix_micros(F.col("received_at")), output / "replay/rating_feed"
    )


def replay_requests(data_dir: str, output: Location) -> Replay:
    """Create a replay of the stored scoring requests in timestamp order."""
    requests_df = read_table(output.spark, data_dir, "score_requests")
    return _replay_in_order(requests_df, F.col("ts"), output / "replay/score_requests")


def replay_rating_files(data_dir: str, output: Location) -> Replay:
    """Create a replay of the archived rating lines as text, with each file in a single delivery."""
    lines_df = read_table(output.spark, data_dir, "rating_lines")
    delivery_id = F.pmod(F.xxhash64("file_name"), _estimate_delivery_count(lines_df))
    return Replay(
        output / "replay/rating_lines",
        lambda staging_folder: _write_deliveries(
            escape_lines(lines_df), delivery_id, staging_folder, "text", "file_name"
        ),
    )


def _estimate_delivery_count(df: DataFrame) -> int:
    bytes_per_delivery = (
        BYTES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )
    return min(
        max(estimate_size_bytes(df) // bytes_per_delivery, MIN_DELIVERIES),
        MAX_DELIVERIES,
    )


def _replay_in_order(df: DataFrame, timestamp: Column, folder: Location) -> Replay:
    """Range-partition rows by timestamp into similar-sized deliveries, keeping ties together."""

    def stage_deliveries(staging_folder: Location) -> None:
        num_deliveries = _estimate_delivery_count(df)
        quantiles = [i / num_deliveries for i in range(1, num_deliveries)]
        boundaries = df.agg(
            F.percentile_approx(timestamp, quantiles, 10 * num_deliveries)
        ).first()[0] or [0]
        delivery_id = F.size(
            F.filter(F.lit(boundaries), lambda boundary: timestamp > boundary)
        )
        _write_deliveries(df, delivery_id, staging_folder, "parquet")

    return Replay(folder, stage_deliveries)


def _write_deliveries(
    df: DataFrame,
    delivery_id: Column,
    staging_folder: Location,
    file_format: str,
    *partition_cols: str,
) -> None:
    deliveries_df = df.withColumn(
        "delivery", F.lpad(delivery_id.cast("string"), 6, "0")
    )
    build_partitioned_writer(deliveries_df, "delivery", *partition_cols).save(
        staging_folder.path, file_format
    )
    if not staging_folder.holds("delivery=*"):
        # Jobs create their tables in the first batch, so empty input still needs one delivery.
        df.drop(*partition_cols).write.save(
            (staging_folder / "delivery=empty").path, file_format
        )


def run_to_completion(query: StreamingQuery, *replays: Replay) -> None:
    """Process the files already in the inboxes, then each pending delivery, and stop the query."""
    try:
        query.processAllAvailable()
        while any([replay.deliver_next() for replay in replays]):
            query.processAllAvailable()
    finally:
        query.stop()


def run_on_feed(
    build_job: Callable[[], FeedJob], data_dir: str, output: Location
) -> DataFrame:
    """Replay the entire stored feed through a job and return its final result."""
    job, replay = run_concurrently(
        output.spark, build_job, lambda: replay_feed(data_dir, output)
    )
    run_to_completion(
        job.start(read_parquet_stream(output.spark, replay.inbox.path, "rating_feed")),
        replay,
    )
    return job.result()
