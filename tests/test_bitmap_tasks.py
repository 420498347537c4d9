"""Tests that the number of bitmaps per task is bounded, regardless of compression ratio."""

from pyspark.sql import functions as F

from halfstar.operators import bitmaps
from halfstar.plans import timelines


def make_sparse_id_ratings(spark):
    return spark.range(2_000).selectExpr(
        "id * 40000 AS user_id", "1L AS item_id", "0L AS ts"
    )


def test_single_period_write_is_split_across_tasks(spark, output, monkeypatch):
    monkeypatch.setattr(timelines, "BITMAPS_PER_TASK", 200)
    summaries = timelines.DailySummaries(output)
    summaries.create(lambda: make_sparse_id_ratings(spark))
    rows_per_file = [
        n
        for _, n in summaries.table.read()
        .groupBy(F.input_file_name())
        .count()
        .collect()
    ]
    assert sum(rows_per_file) == 2_001
    assert max(rows_per_file) < 400


def test_bitmap_merge_is_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(bitmaps, "BITMAPS_PER_TASK", 200)
    daily_df = bitmaps.build_daily_bitmaps(make_sparse_id_ratings(spark))
    merged_df = bitmaps._merge_bitmaps(daily_df, "date", by_bucket=True)
    rows_per_partition = [
        n for _, n in merged_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_partition) == 2_001
    assert max(rows_per_partition) < 400


def test_incremental_bitmap_merge_is_split_across_tasks(spark, output, monkeypatch):
    monkeypatch.setattr(timelines, "BITMAPS_PER_TASK", 200)
    summaries = timelines.DailySummaries(output)
    summaries.create(lambda: make_sparse_id_ratings(spark))
    batch_df = bitmaps.build_daily_bitmaps(make_sparse_id_ratings(spark))
    merged_df = summaries.table.totals_with(batch_df, bitmap=F.bitmap_or_agg)
    rows_per_partition = [
        n for _, n in merged_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_partition) == 2_001
    assert max(rows_per_partition) < 200
