"""Date-range and point-in-time jobs over the rating history and feed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.calendar import unix_second
from halfstar.functions.ratings import is_valid_rating_row
from halfstar.operators.bitmaps import (
    BITMAPS_PER_TASK,
    SUMMARY_KEY,
    build_daily_bitmaps,
    compute_range_densities,
    turnover,
)
from halfstar.operators.joins import union_all
from halfstar.operators.point_in_time import compute_scores_as_of
from halfstar.plans.upkeep import upsert_exactly_once
from halfstar.sources.files import Location
from halfstar.sources.partitioned import KeyedTable, partition_by_period
from halfstar.sources.scratch import resolve_output_folder
from halfstar.sources.tables import read_table, read_valid_ratings

# Days of summaries per partition. Each partition is rewritten as a whole.
PERIOD_DAYS = 91

# Lengths of the trailing windows reported at each month end.
REPORT_WINDOW_DAYS = [7, 30, 365]


class DailySummaries:
    """Daily user and item bitmaps that serve any date-range query without reading raw ratings."""

    def __init__(self, location: Location) -> None:
        partitioning = partition_by_period(
            F.col("date"), PERIOD_DAYS, rows_per_task=BITMAPS_PER_TASK
        )
        self.table = KeyedTable(location, SUMMARY_KEY, partitioning)

    def create(self, read_history: Callable[[], DataFrame]) -> None:
        """Build the table from the valid ratings returned by ``read_history``, unless it exists."""
        if not self.table.exists():
            self.table.upsert(build_daily_bitmaps(read_history()), "history")

    def merge(self, feed_df: DataFrame) -> None:
        """Merge a batch's new valid events, however late. Only affected partitions are rewritten."""

        def merge_bitmaps(events_df: DataFrame) -> DataFrame:
            return self.table.totals_with(
                build_daily_bitmaps(events_df), bitmap=F.bitmap_or_agg
            )

        upsert_exactly_once(feed_df, self.table, merge_bitmaps)

    def densities(self, ranges_df: DataFrame) -> DataFrame:
        """Add the exact rating matrix size and density to each ``(first_date, last_date)`` row."""
        return compute_range_densities(ranges_df, self.table.near)

    def turnover(self, period: Column) -> DataFrame:
        """Count the active, new, retained and returning users and items per ``period`` index."""
        return turnover(self.table.read(), period)

    def month_ends(self) -> DataFrame:
        """Return the ``last_date`` of each month that has a rating."""
        return (
            self.table.read().select(F.last_day("date").alias("last_date")).distinct()
        )


def date_range_density(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute exact matrix size and density for the trailing week, month and year per month end."""
    summaries = _refresh_summaries(spark, data_dir, output_dir)
    windows_df = summaries.month_ends().withColumn(
        "n_days", F.explode(F.lit(REPORT_WINDOW_DAYS))
    )
    ranges_df = windows_df.withColumn(
        "first_date", F.date_sub("last_date", F.col("n_days") - 1)
    )
    return summaries.densities(ranges_df).drop("first_date")


def monthly_turnover(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each month's users and items that are new, retained, or returning after inactivity.

    New users and items have no fitted effect in a model trained before that month. The counts are
    exact, and come from the same stored summaries as :func:`date_range_density`.
    """
    summaries = _refresh_summaries(spark, data_dir, output_dir)
    turnover_df = summaries.turnover(F.expr("12 * year(date) + month(date) - 1"))
    month_start = F.expr("make_date(int(floor(period / 12)), pmod(period, 12) + 1, 1)")
    return turnover_df.select(month_start.alias("month"), *turnover_df.columns[1:])


def point_in_time_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's counts, effects and prediction from the ratings available before it.

    Historical ratings become available at their event time, and feed events when they are received.
    """
    history_df = read_valid_ratings(spark, data_dir).withColumn("known_at", F.col("ts"))
    events_df = (
        read_table(spark, data_dir, "rating_feed")
        .filter(is_valid_rating_row())
        .distinct()
    )
    received_df = events_df.withColumn("known_at", unix_second(F.col("received_at")))
    requests_df = read_table(spark, data_dir, "score_requests")
    return compute_scores_as_of(requests_df, union_all([history_df, received_df]))


def _refresh_summaries(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DailySummaries:
    summaries = DailySummaries(
        resolve_output_folder(spark, output_dir) / "daily_summaries"
    )
    summaries.create(lambda: read_valid_ratings(spark, data_dir))
    summaries.merge(read_table(spark, data_dir, "rating_feed"))
    return summaries
