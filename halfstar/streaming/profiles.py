"""Streaming jobs that maintain running aggregates per item, day and user.

Each class owns one output folder. ``start`` takes a stream of the rating feed and resumes
from the checkpoint, and ``result`` reads the state as of the last completed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from halfstar.functions import calendar
from halfstar.functions.penalties import regularized_mean
from halfstar.operators.joins import union_all
from halfstar.operators.profiles import (
    centre_totals,
    aggregate_ratings,
    add_mean_rating,
)
from halfstar.plans.upkeep import daily_profile_table
from halfstar.session import run_concurrently
from halfstar.sources.files import Location
from halfstar.sources.partitioned import AppendTable, KeyedTable
from halfstar.sources.scratch import materialize, resolve_output_folder
from halfstar.sources.tables import read_valid_ratings
from halfstar.streaming.replay import run_on_feed
from halfstar.streaming.runtime import start_event_query

# An event is late if it is received more than this many seconds after its event time.
LATE_AFTER_SECONDS = calendar.SECONDS_PER_DAY


class ItemEffects:
    """Maintains per-item rating counts and sums over the history and all events, even late ones.

    Each event changes the global mean and therefore every effect. Storing the sums and deriving
    effects at read time keeps them all up to date while a batch writes only the affected items.
    """

    def __init__(self, output: Location, history_df: DataFrame) -> None:
        self.output = output
        self.items = KeyedTable(output / "items", ["item_id"])
        self.items.upsert(aggregate_ratings(history_df, "item_id"), "history")

    def start(self, feed_df: DataFrame) -> StreamingQuery:
        """Start or resume the streaming query on the rating feed."""
        return start_event_query(feed_df, self._add, self.output)

    def _add(self, events_df: DataFrame, batch_label: str) -> None:
        self.items.add(aggregate_ratings(events_df, "item_id"), batch_label)

    def result(self) -> DataFrame:
        """Return ``(item_id, n, mean_rating, effect)``, centring effects on the current mean."""
        effect = regularized_mean(F.col("resid_sum"), F.col("n")).alias("effect")
        return centre_totals(self.items.read()).select(
            "item_id", "n", "mean_rating", effect
        )


class DailyProfile:
    """Maintains the daily count and mean rating of on-time events.

    Late events are counted and stored separately.
    """

    def __init__(self, output: Location) -> None:
        self.output = output
        self.days = daily_profile_table(output)
        self.late_events = AppendTable(output / "late_events")

    def start(self, feed_df: DataFrame) -> StreamingQuery:
        """Start or resume the streaming query on the rating feed."""
        return start_event_query(feed_df, self._add, self.output)

    def _add(self, events_df: DataFrame, batch_label: str) -> None:
        received_micros = calendar.unix_micros(F.col("received_at"))
        # Round up to seconds so sub-second lateness counts and extreme timestamps can't overflow.
        late_cutoff = (
            F.ceil(received_micros / calendar.MICROS_PER_SECOND) - LATE_AFTER_SECONDS
        )
        events_df = events_df.withColumn("late", F.col("ts") < late_cutoff)
        daily_totals_df = events_df.groupBy(
            calendar.date(F.col("ts")).alias("date")
        ).agg(
            F.expr("count_if(NOT late) AS n"),
            F.expr("sum(if(late, 0D, rating)) AS rating_sum"),
            F.expr("count_if(late) AS n_late"),
        )
        run_concurrently(
            events_df.sparkSession,
            lambda: self.days.add(daily_totals_df, batch_label),
            lambda: self.late_events.append(
                events_df.filter("late").drop("late"), batch_label
            ),
        )

    def result(self) -> DataFrame:
        """Return ``(date, n, mean_rating, n_late)`` for each day with at least one event."""
        return add_mean_rating(self.days.read()).select(
            "date", "n", "mean_rating", "n_late"
        )


class CurrentUserMeans:
    """Maintains each user's mean over their latest rating of each item.

    Each batch applies deltas for new and replaced ratings to the user totals, so the cost doesn't
    grow with the size of a user's rating history.
    """

    def __init__(self, output: Location) -> None:
        self.output = output
        self.pairs = KeyedTable(output / "current_ratings", ["user_id", "item_id"])
        self.users = KeyedTable(output / "users", ["user_id"])

    def start(self, feed_df: DataFrame) -> StreamingQuery:
        """Start or resume the streaming query on the rating feed."""
        return start_event_query(feed_df, self._apply, self.output)

    def _apply(self, events_df: DataFrame, batch_label: str) -> None:
        incoming_df = events_df.selectExpr(
            *self.pairs.key, "struct(ts, event_id, rating) AS new"
        )
        existing_df = self.pairs.matching(
            incoming_df.withColumnRenamed("new", "current")
        )
        merged_df = materialize(
            union_all([incoming_df, existing_df.withColumnRenamed("current", "old")])
            .groupBy(*self.pairs.key)
            .agg(
                F.count("new").alias("n_events"),
                F.max("old").alias("old"),
                F.max(F.coalesce("new", "old")).alias("current"),
            )
        )
        deltas_df = merged_df.groupBy("user_id").agg(
            F.expr("count_if(old IS NULL) AS n_items"),
            F.expr("sum(current.rating - coalesce(old.rating, 0D)) AS rating_sum"),
            F.expr("sum(n_events) AS n_events"),
            F.expr("max(current.ts) AS last_ts"),
        )
        # Upsert users first: their deltas depend on the user-item state from before this batch.
        self.users.upsert(self.users.totals_with(deltas_df, last_ts=F.max), batch_label)
        self.pairs.upsert(merged_df.select(*self.pairs.key, "current"), batch_label)

    def result(self) -> DataFrame:
        """Return ``(user_id, n_items, mean_rating, n_replaced, last_ts)`` for each user."""
        return self.users.read().selectExpr(
            "user_id",
            "n_items",
            "rating_sum / n_items AS mean_rating",
            "n_events - n_items AS n_replaced",
            "last_ts",
        )


def stream_item_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize from the history, stream the feed, and return each item's regularized effect."""
    output = resolve_output_folder(spark, output_dir)
    history_df = read_valid_ratings(spark, data_dir)
    return run_on_feed(lambda: ItemEffects(output, history_df), data_dir, output)


def stream_daily_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the feed and return the count and mean rating per day, excluding late events."""
    output = resolve_output_folder(spark, output_dir)
    return run_on_feed(lambda: DailyProfile(output), data_dir, output)


def stream_current_user_means(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the feed and return each user's mean, using their latest rating of each item."""
    output = resolve_output_folder(spark, output_dir)
    return run_on_feed(lambda: CurrentUserMeans(output), data_dir, output)
