"""Streaming jobs that monitor a frozen model's error and drift on incoming ratings.

Events are scored per micro-batch so that the join can detect key skew in the current batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from halfstar.functions import calendar
from halfstar.functions.metrics import TARGET_RMSE
from halfstar.operators.effects import EffectModel
from halfstar.operators.factors import BASELINE_STAGES
from halfstar.operators.fitting import fit_effects
from halfstar.sources.files import Location
from halfstar.sources.models import ModelStore
from halfstar.sources.partitioned import (
    KeyedTable,
    partition_by_hash,
    partition_by_period,
)
from halfstar.sources.scratch import resolve_output_folder
from halfstar.sources.tables import read_valid_ratings
from halfstar.streaming.replay import run_on_feed
from halfstar.streaming.runtime import start_event_query

WINDOW_SECONDS = calendar.SECONDS_PER_DAY
SLIDE_SECONDS = 6 * calendar.SECONDS_PER_HOUR

# Minimum event count and absolute mean residual (in stars) to flag a movie on a given day.
DRIFT_MIN_EVENTS = 10
DRIFT_MIN_STARS = 1.0


class ErrorMonitor:
    """Tracks model RMSE over sliding one-day event-time windows, including all late events."""

    def __init__(self, output: Location, model: EffectModel) -> None:
        self.output, self.model = output, model
        single_partition = partition_by_hash("window_start", count=1)
        self.windows = KeyedTable(
            output / "windows", ["window_start"], single_partition
        )

    def start(self, feed_df: DataFrame) -> StreamingQuery:
        """Start or resume the streaming query on the rating feed."""
        return start_event_query(feed_df, self._add, self.output)

    def _add(self, events_df: DataFrame, batch_label: str) -> None:
        slide_start = F.col("ts") - F.pmod("ts", SLIDE_SECONDS)
        window_totals_df = (
            self.model.residuals(events_df)
            .withColumn(
                "offset",
                F.explode(F.lit(list(range(0, WINDOW_SECONDS, SLIDE_SECONDS)))),
            )
            .groupBy((slide_start - F.col("offset")).alias("window_start"))
            .agg(
                F.count("*").alias("n"),
                F.expr("count_if(n_unseen > 0) AS n_unseen"),
                F.expr("sum(residual * residual) AS squares"),
            )
        )
        rmse = F.sqrt(F.col("squares") / F.col("n"))
        metrics = {"rmse": rmse, "meets_target": rmse < TARGET_RMSE}
        self.windows.upsert(
            self.windows.totals_with(window_totals_df).withColumns(metrics), batch_label
        )

    def result(self) -> DataFrame:
        """Return ``(window_start, n, n_unseen, rmse, meets_target)`` for each non-empty window."""
        return self.windows.read().drop("squares")


class DriftMonitor:
    """Flags days when a movie's ratings deviate sharply from the model, e.g. review bombing.

    Later events can clear a flag, so every day with enough events is stored with its flag status.
    """

    def __init__(self, output: Location, model: EffectModel) -> None:
        self.output, self.model = output, model
        weekly_partitioning = partition_by_period(F.col("date"), calendar.DAYS_PER_WEEK)
        self.totals = KeyedTable(
            output / "item_days", ["item_id", "date"], weekly_partitioning
        )
        self.flags = KeyedTable(
            output / "flags", ["item_id", "date"], weekly_partitioning
        )

    def start(self, feed_df: DataFrame) -> StreamingQuery:
        """Start or resume the streaming query on the rating feed."""
        return start_event_query(feed_df, self._add, self.output)

    def _add(self, events_df: DataFrame, batch_label: str) -> None:
        daily_totals_df = (
            self.model.residuals(events_df)
            .groupBy("item_id", calendar.date(F.col("ts")).alias("date"))
            .agg(F.count("*").alias("n"), F.sum("residual").alias("resid_sum"))
        )
        self.totals.add(daily_totals_df, batch_label)
        flags_df = (
            self.totals.written(batch_label)
            .filter(F.col("n") >= DRIFT_MIN_EVENTS)
            .selectExpr("item_id", "date", "n", "resid_sum / n AS mean_residual")
            .withColumn("flagged", F.abs("mean_residual") >= DRIFT_MIN_STARS)
        )
        self.flags.upsert(flags_df, batch_label)

    def result(self) -> DataFrame:
        """Return ``(item_id, date, n, mean_residual)`` for the currently flagged days."""
        return self.flags.read().filter("flagged").drop("flagged")


def load_or_fit_baseline(data_dir: str, output: Location) -> EffectModel:
    """Load the item and user baseline from ``output``, or fit it on the history if missing."""
    history_df = read_valid_ratings(output.spark, data_dir)
    return ModelStore(output / "model").load_or_fit(
        lambda: fit_effects(history_df, BASELINE_STAGES)
    )


def stream_error_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the feed and return the baseline model's RMSE over sliding one-day windows."""
    output = resolve_output_folder(spark, output_dir)
    return run_on_feed(
        lambda: ErrorMonitor(output, load_or_fit_baseline(data_dir, output)),
        data_dir,
        output,
    )


def stream_item_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the feed and return the days when a movie's ratings drift from the baseline model."""
    output = resolve_output_folder(spark, output_dir)
    return run_on_feed(
        lambda: DriftMonitor(output, load_or_fit_baseline(data_dir, output)),
        data_dir,
        output,
    )
