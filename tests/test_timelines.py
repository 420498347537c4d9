"""Test date-range queries over daily bitmaps and point-in-time scoring without data leakage."""

import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from halfstar.plans.timelines import DailySummaries, point_in_time_scores
from tests.brute_force import to_utc_datetime
from tests.odd_tables import SECONDS_PER_DAY
from tests.support import (
    assert_rows,
    create_df,
    stop_at_commit,
    write_tables,
)

# Adjacent IDs across bitmap bucket boundaries, and IDs with identical low-order bits.
BOUNDARY_IDS = [
    -(2**63),
    -32_769,
    -32_768,
    -1,
    0,
    1,
    32_767,
    32_768,
    2**32,
    2**47,
    2**63 - 2,
    2**63 - 1,
]


def epoch_day_to_date(epoch_day):
    return to_utc_datetime(epoch_day * SECONDS_PER_DAY).date()


def test_date_range_counts_match_full_recount_after_incremental_merges(spark, output):
    rng = random.Random(1)
    rows = [
        (
            *rng.choices(BOUNDARY_IDS, k=2),
            3.0,
            rng.randrange(-99 * SECONDS_PER_DAY, 300 * SECONDS_PER_DAY),
        )
        for _ in range(400)
    ]
    feed = [
        (event_id, *row, to_utc_datetime(0)) for event_id, row in enumerate(rows[300:])
    ]
    summaries = DailySummaries(output)
    summaries.create(lambda: create_df(spark, rows[:300]))
    with stop_at_commit("/output/delivery-0/"):
        summaries.merge(create_df(spark, feed[40:-1], "rating_feed"))
    summaries.create(pytest.fail)
    summaries.merge(create_df(spark, feed[:60] * 2, "rating_feed"))

    before = {Path(uri).parent for uri in summaries.table.read().inputFiles()}
    summaries.merge(create_df(spark, feed, "rating_feed"))
    after = {Path(uri).parent for uri in summaries.table.read().inputFiles()}
    assert len(before) > 4 and len(after - before) == 1

    start_days = [rng.randrange(-110, 310) for _ in range(60)]
    ranges = [
        (
            epoch_day_to_date(start),
            epoch_day_to_date(start + rng.choice([-1, 0, 2, 9, 40])),
        )
        for start in start_days
    ]
    ranges += [ranges[0], (date(1900, 1, 1), date(2100, 1, 1))]
    expected = [(None, epoch_day_to_date(0), 0, 0, 0, None)]
    for first_date, last_date in ranges:
        rows_in_range = [
            row
            for row in rows
            if first_date <= to_utc_datetime(row[3]).date() <= last_date
        ]
        num_users, num_items = (
            len({row[col_index] for row in rows_in_range}) for col_index in (0, 1)
        )
        density = (
            len(rows_in_range) / (num_users * num_items) if rows_in_range else None
        )
        expected.append(
            (first_date, last_date, len(rows_in_range), num_users, num_items, density)
        )
    ranges_df = create_df(
        spark, [row[:2] for row in expected], "first_date DATE, last_date DATE"
    )
    assert_rows(summaries.densities(ranges_df), expected)


def test_weekly_turnover_matches_set_based_reference(spark, output):
    rng = random.Random(2)
    weeks = [-3, -2, -1, 0, 1, 3, 4, 9]
    timestamps = [
        (7 * week + rng.randrange(7)) * SECONDS_PER_DAY
        for week in weeks
        for _ in range(6)
    ]
    rows = [(*rng.choices(BOUNDARY_IDS, k=2), 3.0, ts) for ts in timestamps] * 2
    expected = []
    for col_index, entity in enumerate(["user_id", "item_id"]):
        active_by_week = {
            week: {
                row[col_index] for row in rows if row[3] // SECONDS_PER_DAY // 7 == week
            }
            for week in weeks
        }
        seen = set()
        for week, ids in active_by_week.items():
            previous_ids = active_by_week.get(week - 1, set())
            segments = ids, ids - seen, ids & previous_ids, (ids & seen) - previous_ids
            expected.append((week, entity, *map(len, segments)))
            seen |= ids
    summaries = DailySummaries(output)
    summaries.create(lambda: create_df(spark, rows))
    assert_rows(summaries.turnover(F.floor(F.unix_date("date") / 7)), expected)


def test_point_in_time_scores_use_only_ratings_known_strictly_before_request(
    spark, tmp_path
):
    early_event = (1, 2, 7, 1.0, 999, to_utc_datetime(19.999999))
    boundary_event = (2, 1, 8, 4.0, -5, to_utc_datetime(20))
    data_dir = write_tables(
        spark,
        tmp_path,
        ratings=[(1, 7, 4.0, 10), (1, 7, 0.5, 21)],
        rating_feed=[early_event, early_event, boundary_event],
        score_requests=[
            (i, 1, 7, ts) for i, ts in enumerate([-(2**63), 10, 11, 20, 21])
        ],
    )
    no_history_scores = 0, None, 0, 0.0, 0, 0.0, None
    assert_rows(
        point_in_time_scores(spark, data_dir),
        [
            (0, *no_history_scores),
            (1, *no_history_scores),
            (2, 1, 4.0, 1, 0.0, 1, 0.0, 4.0),
            (3, 2, 2.5, 2, 0.0, 1, 1.5 / 6, 2.5 + 1.5 / 6),
            (4, 3, 3.0, 2, -1 / 7, 2, 2 / 7, 3 + 1 / 7),
        ],
    )
