from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from halfstar.functions import calendar
from halfstar.functions.metrics import correlation, rmse
from halfstar.functions.penalties import SINGLE_GRID, STAGED_GRID, penalty_label
from halfstar.functions.ratings import clip_to_scale, is_valid_rating_row
from halfstar.operators.profiles import add_calendar_columns
from tests.odd_tables import INVALID_RATINGS
from tests.support import create_df


def apply(spark, column_fn, values, data_type):
    df = create_df(spark, [[value] for value in values], f"x {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("x"))).collect()]


def seconds(text):
    return int(datetime.fromisoformat(text).replace(tzinfo=timezone.utc).timestamp())


def test_week_uses_day_of_year_instead_of_iso_week(spark):
    timestamps = map(seconds, ["2005-01-01", "2005-01-06", "2005-01-07", "2004-12-31"])
    assert apply(spark, calendar.week, timestamps, "BIGINT") == [1, 1, 2, 53]


def test_weekday_is_numbered_from_sunday_to_saturday(spark):
    timestamps = map(seconds, ["2005-01-02", "2005-01-08 23:59:59"])
    assert apply(spark, calendar.weekday, timestamps, "BIGINT") == [1, 7]


def test_negative_timestamp_maps_to_pre_epoch_date(spark):
    row = add_calendar_columns(create_df(spark, [(1, 1, 3.0, -3600)])).first()
    assert row[4:] == (
        datetime(1969, 12, 31, 23),
        date(1969, 12, 31),
        1969,
        12,
        53,
        4,
        23,
    )


def test_out_of_range_timestamp_gives_null_calendar_columns(spark):
    df = create_df(spark, [(1, 1, 3.0, 2**63 - 1), (1, 1, 3.0, -(2**63))])
    for row in add_calendar_columns(df).collect():
        assert (row.rated_at, row.date, row.year) == (None, None, None)


def test_local_hours_follow_daylight_saving(spark):
    times = [
        "2024-03-10 06:30",
        "2024-03-10 07:30",
        "2024-11-03 05:30",
        "2024-11-03 06:30",
    ]

    def to_new_york_hour(ts):
        return calendar.hour(calendar.to_local_seconds(ts, "America/New_York"))

    assert apply(spark, to_new_york_hour, map(seconds, times), "BIGINT") == [1, 3, 1, 1]


def test_date_uses_utc_regardless_of_time_zone(spark):
    row = add_calendar_columns(
        create_df(spark, [(1, 1, 3.0, 0)]), "America/New_York"
    ).first()
    assert (row.date, row.year, row.hour) == (date(1970, 1, 1), 1969, 19)


def test_every_row_is_classified_as_valid_or_invalid(spark):
    df = create_df(spark, [(1, 1, 0.5, 0), (1, 1, 5.0, -1), *INVALID_RATINGS])
    assert df.filter(is_valid_rating_row()).count() == 2
    assert df.filter(~is_valid_rating_row()).count() == len(INVALID_RATINGS)


def test_clipping_preserves_null_predictions(spark):
    assert apply(spark, clip_to_scale, [0.1, 3.3, 5.2, None], "DOUBLE") == [
        0.5,
        3.3,
        5.0,
        None,
    ]


@pytest.mark.parametrize(
    "errors, expected", [([1.0, -7.0], 5.0), ([1.0, None], None), ([], None)]
)
def test_rmse_propagates_nulls(spark, errors, expected):
    assert apply(spark, rmse, errors, "DOUBLE") == [expected]


def test_correlation_with_a_constant_is_null(spark):
    df = create_df(spark, [(1.0, 0.1), (2.0, 0.1), (4.0, 0.1)], "x DOUBLE, y DOUBLE")
    x, y = F.col("x"), F.col("y")
    assert df.agg(correlation(x, y), correlation(x, -x)).first() == (
        None,
        pytest.approx(-1),
    )


def test_grids_include_endpoints_without_floating_point_drift():
    assert (len(SINGLE_GRID), SINGLE_GRID[0], SINGLE_GRID[-1]) == (41, 0, 10)
    assert STAGED_GRID == tuple(tenths / 10 for tenths in range(40, 61))


def test_penalty_labels_omit_trailing_zeros(spark):
    labels = apply(spark, penalty_label, [10.0, 4.75, 0.0, None], "DOUBLE")
    assert labels == ["10", "4.75", "0", ""]
