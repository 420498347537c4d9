"""Exact distinct counts of users and items over any date range, computed from daily bitmaps.

Daily distinct counts aren't additive, but bitmaps of the ids can be merged. An id's high bits
select the bucket and its low 15 bits the position in that bucket's bitmap, so 64-bit ids never
collide. Dense ids share a bitmap, while sparse ids need one each.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions import calendar
from halfstar.functions.ratings import USER_ITEM_KEY
from halfstar.operators.joins import lookup
from halfstar.operators.partitioning import HotKeys, choose_num_partitions
from halfstar.session import run_concurrently
from halfstar.sources.scratch import materialize

# A Spark bitmap holds 2**15 bits.
POSITION_BITS = 15

# A bitmap takes 4 KB in a sort regardless of compression, so tasks are sized by bitmap count.
BITMAPS_PER_TASK = 16_384

BITMAP_KEY = ("entity", "bucket")
SUMMARY_KEY = ("date", *BITMAP_KEY)
DATE_RANGE_COLUMNS = ("first_date", "last_date")


def build_daily_bitmaps(rows: DataFrame) -> DataFrame:
    """Build daily user and item id bitmaps as ``(date, entity, bucket, n, bitmap)``.

    ``n`` is the rating count. The ids are repartitioned before aggregation, because building
    bitmaps map-side would shuffle 4 KB for nearly every rating of a large table.
    """
    dated = rows.withColumn("date", calendar.date(F.col("ts"))).dropna(subset="date")
    ids = dated.unpivot("date", USER_ITEM_KEY, "entity", "id")
    ids = ids.withColumn("bucket", F.shiftright("id", POSITION_BITS))
    bitmap = F.bitmap_construct_agg(F.pmod("id", 2**POSITION_BITS))
    aggs = F.count("*").alias("n"), bitmap.alias("bitmap")
    (hot_keys,) = HotKeys.in_rows(ids, [SUMMARY_KEY])
    num_partitions = choose_num_partitions(ids)
    return hot_keys.per_key(
        ids, num_partitions, lambda df: df.groupBy(*SUMMARY_KEY).agg(*aggs)
    )


def compute_range_densities(
    ranges: DataFrame, load_bitmaps: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add ``n_ratings``, ``n_users``, ``n_items`` and ``density`` to ``(first_date, last_date)``.

    Both bounds are inclusive. A range with no ratings, including one with null or reversed bounds,
    gets counts of 0 and a null density. ``load_bitmaps`` takes a DataFrame of dates and must return
    :func:`build_daily_bitmaps` output covering at least those dates.

    Dates covered by the same set of ranges form a segment, whose bitmaps are merged once and
    reused for all of those ranges.
    """
    spark = ranges.sparkSession
    epoch_days = F.sequence(*map(F.unix_date, DATE_RANGE_COLUMNS))
    valid_ranges = (
        ranges.select(*DATE_RANGE_COLUMNS).filter("first_date <= last_date").distinct()
    )
    exploded = valid_ranges.withColumn("date", F.explode(epoch_days))
    range_dates = materialize(
        exploded.withColumn("date", F.date_from_unix_date("date"))
    )
    segment_bounds = F.max("first_date").alias("opens"), F.min("last_date").alias(
        "closes"
    )
    dates = materialize(range_dates.groupBy("date").agg(*segment_bounds))
    segment_key = ("opens", "closes")
    segment_bitmaps, range_segments = run_concurrently(
        spark,
        lambda: materialize(
            _merge_bitmaps(
                lookup(load_bitmaps(dates), dates, "date").dropna(), *segment_key
            )
        ),
        lambda: materialize(lookup(range_dates, dates, "date").drop("date").distinct()),
    )
    user_filter, item_filter = (
        f"FILTER (WHERE entity = '{column}')" for column in USER_ITEM_KEY
    )
    count_exprs = {
        "n_ratings": f"sum(n) {user_filter}",
        "n_users": f"sum(bitmap_count(bitmap)) {user_filter}",
        "n_items": f"sum(bitmap_count(bitmap)) {item_filter}",
    }
    merged = _merge_bitmaps(
        lookup(segment_bitmaps, range_segments, *segment_key), *DATE_RANGE_COLUMNS
    )
    counts = merged.groupBy(*DATE_RANGE_COLUMNS).agg(
        *(F.expr(sql).alias(name) for name, sql in count_exprs.items())
    )
    with_counts = ranges.join(counts, list(DATE_RANGE_COLUMNS), "left").fillna(
        0, list(count_exprs)
    )
    matrix_size = F.col("n_users").cast("double") * F.col("n_items")
    return with_counts.withColumn("density", F.try_divide("n_ratings", matrix_size))


def turnover(daily_bitmaps: DataFrame, period: Column) -> DataFrame:
    """Return retention counts as ``(period, entity, n_active, n_new, n_retained, n_returned)``.

    ``daily_bitmaps`` comes from :func:`build_daily_bitmaps`, and ``period`` must map consecutive
    ``date`` intervals to consecutive integers. An active user or item is new if it appears in no
    earlier period, retained if it appears in the previous period, and returned otherwise. A period
    with no ratings produces no row, and the next period has no retained ids.

    The cumulative union is computed per bucket, so the cost is linear rather than quadratic in the
    number of periods, and a window holds one bitmap per period regardless of how active an id is.
    """
    window = Window.partitionBy(*BITMAP_KEY).orderBy("period")
    two_period_window = window.rangeBetween(-1, Window.currentRow)
    n_active = F.bitmap_count("bitmap")
    union = F.bitmap_or_agg("bitmap")
    n_retained = F.sum(n_active).over(two_period_window) - F.bitmap_count(
        union.over(two_period_window)
    )
    n_cumulative = F.bitmap_count(union.over(window))
    return (
        _merge_bitmaps(
            daily_bitmaps.withColumn("period", period), "period", by_bucket=True
        )
        .withColumns(
            {"n_active": n_active, "n_retained": n_retained, "n_so_far": n_cumulative}
        )
        .withColumn("n_new", F.col("n_so_far") - F.lag("n_so_far", 1, 0).over(window))
        .groupBy("period", "entity")
        .agg(*(F.sum(name).alias(name) for name in ("n_active", "n_new", "n_retained")))
        .withColumn("n_returned", F.expr("n_active - n_new - n_retained"))
    )


def _merge_bitmaps(
    bitmaps: DataFrame, *group_cols: str, by_bucket: bool = False
) -> DataFrame:
    """Merge bitmaps per group and bucket. ``by_bucket`` puts a bucket's groups in one partition."""
    aggs = F.sum("n").alias("n"), F.bitmap_or_agg("bitmap").alias("bitmap")
    partition_key = BITMAP_KEY if by_bucket else (*group_cols, *BITMAP_KEY)
    repartitioned = bitmaps.repartition(
        choose_num_partitions(bitmaps, BITMAPS_PER_TASK), *partition_key
    )
    return repartitioned.groupBy(*group_cols, *BITMAP_KEY).agg(*aggs)
