"""Test that streaming jobs match batch results across micro-batch splits, replays and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from halfstar.errors import DataCheckError
from halfstar.operators.outcomes import join_next_rating
from halfstar.sources.tables import read_valid_ratings
from halfstar.sources.text import stream_lines
from halfstar.streaming import monitoring, predicting, profiles
from halfstar.streaming.loading import LineLoader, stream_load_rating_lines
from halfstar.streaming.replay import run_to_completion
from halfstar.streaming.runtime import read_parquet_stream
from tests import brute_force, odd_tables
from tests.odd_tables import SECONDS_PER_DAY
from tests.support import (
    assert_rows,
    create_df,
    stop_at_commit,
    write_rows,
    write_tables,
)

TABLES = odd_tables.build_tables()
FEED = TABLES["rating_feed"]

# The batches are out of order and overlap, so some events are redelivered.
FEED_BATCHES = [FEED[120:], FEED[:140]]


class FileStreamSource:
    def __init__(self, spark, folder, table="rating_feed"):
        self.spark = spark
        self.folder = folder / table
        self.table = table
        self.folder.mkdir()
        self.stream = read_parquet_stream(spark, str(self.folder), table)

    def deliver(self, rows):
        file_name = f"{len(list(self.folder.iterdir()))}.parquet"
        write_rows(self.spark, self.folder / file_name, rows, self.table)


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path)


def process_available_input(job, *sources):
    run_to_completion(job.start(*(source.stream for source in sources)))


def create_item_effects_job(output, data_dir):
    return profiles.ItemEffects(output, read_valid_ratings(output.spark, data_dir))


def create_daily_profile_job(output, data_dir):
    return profiles.DailyProfile(output)


def create_user_means_job(output, data_dir):
    return profiles.CurrentUserMeans(output)


def create_error_monitor_job(output, data_dir):
    return monitoring.ErrorMonitor(
        output, monitoring.load_or_fit_baseline(data_dir, output)
    )


def create_drift_monitor_job(output, data_dir):
    return monitoring.DriftMonitor(
        output, monitoring.load_or_fit_baseline(data_dir, output)
    )


def test_online_predictions_raise_on_out_of_order_event(spark, inbox, output):
    job = predicting.OnlinePredictions(output, create_df(spark, [(1, 1, 3.0, 0)]))
    inbox.deliver([(1, 1, 1, 5.0, 0, brute_force.to_utc_datetime(9))])
    process_available_input(job, inbox)
    inbox.deliver([(2, 1, 1, 1.0, 0, brute_force.to_utc_datetime(8))])
    with pytest.raises(StreamingQueryException, match=DataCheckError.__name__):
        process_available_input(job, inbox)
    assert_rows(job.result(), [(1, 1, 5.0, 1, 3.0)])


def test_late_request_preserves_later_outcomes_for_same_user_and_item(
    spark, inbox, output, odd_dir, tmp_path
):
    request_source = FileStreamSource(spark, tmp_path, "score_requests")
    job = predicting.RequestOutcomes(
        output, monitoring.load_or_fit_baseline(odd_dir, output)
    )
    inbox.deliver([(9, 1, 1, 4.0, 2 * SECONDS_PER_DAY, brute_force.to_utc_datetime(0))])
    for request in [(1, 1, 1, SECONDS_PER_DAY), (2, 1, 1, 0)]:
        request_source.deliver([request])
        process_available_input(job, request_source, inbox)
    assert_rows(job.result().select("request_id", "event_id"), [(1, 9), (2, None)])


def test_join_next_rating_matches_within_one_day_inclusive(spark):
    received_at = brute_force.to_utc_datetime(0)
    events = [
        (9, 1, 1, 2.0, SECONDS_PER_DAY, received_at),
        (8, 1, 1, 4.0, SECONDS_PER_DAY, received_at),
    ]
    events += [
        (7, 1, 1, 1.0, SECONDS_PER_DAY + 5, received_at),
        (6, 1, 2, 1.0, 0, received_at),
    ]
    timestamps = [
        -1,
        0,
        SECONDS_PER_DAY,
        SECONDS_PER_DAY + 1,
        SECONDS_PER_DAY + 6,
        None,
    ]
    requests_df = create_df(
        spark, [(i, 1, 1, ts) for i, ts in enumerate(timestamps)], "score_requests"
    )
    joined_df = join_next_rating(requests_df, create_df(spark, events, "rating_feed"))
    expected = [None, 8, 8, 7, None, None]
    assert_rows(joined_df.select("request_id", "answer.event_id"), enumerate(expected))


def test_later_events_can_clear_drift_flag(inbox, output, odd_dir):
    job = monitoring.DriftMonitor(
        output, monitoring.load_or_fit_baseline(odd_dir, output)
    )
    for ids, rating, expected_flags in [
        (range(5_000, 5_010), 0.5, 1),
        (range(6_000, 6_010), 5.0, 0),
    ]:
        inbox.deliver(
            [(i, i, 12_345, rating, 0, brute_force.to_utc_datetime(0)) for i in ids]
        )
        process_available_input(job, inbox)
        assert job.result().count() == expected_flags


def test_query_is_stateless_and_drops_only_duplicate_events(inbox, output):
    old_event = (1, 1, 1, 3.0, 0, brute_force.to_utc_datetime(9))
    late_event = (2, 1, 1, 5.0, 0, brute_force.to_utc_datetime(30 * SECONDS_PER_DAY))
    job = profiles.DailyProfile(output)
    for events in [[late_event], [old_event, late_event]]:
        inbox.deliver(events)
        run_to_completion(query := job.start(inbox.stream))
        assert query.lastProgress.stateOperators == []
    assert_rows(job.result().drop("date"), [(1, 3.0, 1)])
    assert_rows(job.late_events.read(), [late_event])


def test_replayed_file_preserves_leading_byte_order_mark(spark, tmp_path):
    data_dir = write_tables(
        spark, tmp_path, rating_lines=[("a.dat", "\ufeff1::2::3::4")]
    )
    assert_rows(stream_load_rating_lines(spark, data_dir), [("a.dat", 0, 1, 0.0)])


def test_restart_between_valid_and_quarantine_commits_loads_each_file_once(
    spark, output, tmp_path
):
    input_dir = tmp_path / "inbox"
    loader = LineLoader(output)
    input_dir.mkdir()
    lines_df = stream_lines(spark, str(input_dir))
    # The malformed lines are synthetic test data.
    (input_dir / "a.dat").write_text("1::2::3::4\n\n1::2::3::4\n")
    with stop_at_commit("/quarantine/"):
        run_to_completion(loader.start(lines_df))
    (input_dir / "b.dat").write_text("1::2::NA::4\n")
    run_to_completion(loader.start(lines_df))
    assert_rows(loader.result(), [("a.dat", 2, 1, 6.0), ("b.dat", 0, 1, 0.0)])
