"""Tests that jobs on the large-input path return correct rows without shuffling the ratings."""

import random
from functools import partial

import pytest
from pyspark.sql import functions as F
from halfstar.operators.factors import FINAL_STAGES
from halfstar.operators.splits import StudySplits
from halfstar.operators.tuning import final_model
from halfstar.session import holding_setting
from halfstar.sources import scratch
from tests.support import assert_same_tables, get_query_plan

ROWS, ITEMS, DAY = 20_000, 40, 86_400


def generate_skewed_ratings():
    """Generate ratings with 1,000 users, a hot item, and single-rating users that can't be held out."""
    rng, rows = random.Random(1), []
    for i in range(ROWS):
        user = i // 20 if i % 50 else ROWS + i
        item = max(rng.randrange(-8, ITEMS), 0) + 1
        rating = 1 + (item % 3 + user % 4 + rng.randrange(4)) / 2
        rows.append((user, item, rating, 18_000 * DAY + rng.randrange(30 * DAY)))
    return rows


@pytest.fixture(scope="module")
def session(spark):
    """Create a session whose broadcast threshold fits dates and genres but not the ratings."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "40kb")
    return session


@pytest.mark.parametrize("open_buckets", [2, 3])
def test_bucketed_rows_are_grouped_without_a_shuffle(spark, monkeypatch, open_buckets):
    monkeypatch.setattr(scratch, "MAX_OPEN_BUCKETS", open_buckets)
    df = spark.range(700).select((F.col("id") % 7).alias("key"))
    counts_df = scratch.bucket_and_materialize(df, "key", 3).groupBy("key").count()
    assert "Exchange" not in get_query_plan(counts_df)
    assert dict(counts_df.collect()) == dict.fromkeys(range(7), 100)
    assert spark.conf.get(scratch.OPEN_FILES_SETTING) == "0"


def test_config_is_restored_when_last_overlapping_override_exits(spark):
    isolated_session = spark.newSession()
    conf_key = "spark.sql.shuffle.partitions"
    original_value = isolated_session.conf.get(conf_key)
    override_conf = partial(holding_setting, isolated_session, conf_key, "77")
    first_override = override_conf()
    first_override.__enter__()
    with override_conf():
        first_override.__exit__(None, None, None)
        assert isolated_session.conf.get(conf_key) == "77"
    assert isolated_session.conf.get(conf_key) == original_value


def test_block_partitioning_with_user_skew_preserves_final_model_effects(
    spark, session
):
    def compute_effects(session):
        columns = (
            "if(id % 3 = 0, -1, id DIV 40) AS user_id",
            f"pmod(xxhash64(id), {ITEMS}) AS item_id",
            "pmod(hash(id), 9) / 2 + 1 AS rating",
            f"pmod(xxhash64(id, 1), {30 * DAY}) AS ts",
            "nullif(string(id % 4), '0') AS genres",
            "id % 10 AS part",
        )
        dev_df = scratch.materialize(session.range(ROWS).selectExpr(*columns))
        model = final_model(
            StudySplits(
                dev_df, dev_df, dev_df.filter("part > 1"), dev_df.filter("part = 0")
            )
        )
        assert list(model.tables) == list(FINAL_STAGES)
        return model.to_frame().toArrow()

    assert_same_tables(compute_effects(session), compute_effects(spark))
