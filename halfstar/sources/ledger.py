"""Deduplicate rating feed events across repeated and out-of-order deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.ratings import RATING_COLUMNS, is_valid_rating_row
from halfstar.sources.files import Location
from halfstar.sources.partitioned import AppendTable, partition_by_period

EVENT_COLUMNS = ("event_id", *RATING_COLUMNS, "received_at")


class EventLedger(AppendTable):
    """All valid events ingested so far, partitioned by the date they were first received.

    Redelivered events are exact copies, so deduplication only scans the dates present in a batch.
    """

    def __init__(self, location: Location) -> None:
        super().__init__(
            location, partition_by_period(F.col("received_at").cast("date"))
        )

    def admit(self, batch_df: DataFrame, label: str) -> DataFrame:
        """Append the batch's new valid events and read them back from storage.

        Idempotent: calling again with the same label returns the same events.
        """
        if not self.has(label):
            valid_df = batch_df.filter(is_valid_rating_row()).select(*EVENT_COLUMNS)
            # Semi join before the anti join, so a small batch is broadcast and the ledger
            # partitions are scanned without a shuffle.
            duplicates_df = self.near(valid_df).join(
                valid_df.select("event_id"), "event_id", "left_semi"
            )
            self.append(
                valid_df.distinct().join(duplicates_df, "event_id", "left_anti"), label
            )
        return self.written(label)
