"""Cluster scalability tests: balanced tasks, size-limited broadcasts, pushdown and pruning."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from halfstar.operators import partitioning
from halfstar.operators.joins import Lookup, filter_known, lookup, join_lookups
from halfstar.operators.partitioning import HotKeys
from halfstar.operators.ranking import get_top_k_per_group, add_exclusive_prefix_sums
from halfstar.operators.tuning import STUDY_MODELS, run_grid_search
from halfstar.plans import effects, profiling
from halfstar.sources.scratch import materialize
from tests.support import assert_rows, create_df, get_query_plan

NUM_ROWS = 48_000


@pytest.fixture(scope="module")
def unaided(spark):
    """Return a session with auto-broadcast and AQE disabled so they cannot mask skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    return session


def get_max_partition_fraction(df):
    sizes = [row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    "hot_key, matched", [("3", NUM_ROWS), ("NULL", NUM_ROWS * 2 // 3)]
)
def test_join_on_skewed_key_keeps_partitions_balanced(unaided, hot_key, matched):
    skewed_df = unaided.range(NUM_ROWS, numPartitions=24).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    joined_df = lookup(
        skewed_df,
        unaided.range(NUM_ROWS).selectExpr("id AS key", "-id AS value"),
        "key",
    )
    assert "Broadcast" not in get_query_plan(joined_df)
    assert get_max_partition_fraction(joined_df) < 1 / 8
    assert joined_df.selectExpr("count(*)", "count_if(value = -key)").first() == (
        NUM_ROWS,
        matched,
    )


def test_hot_key_salting_scales_with_partition_count_and_key_frequency(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "20000")
    count_expr = "CASE id WHEN 0 THEN 500000 WHEN 1 THEN 100 ELSE 10 END AS n"
    counts_df = session.range(100_000).selectExpr("id", count_expr)
    salt_counts_df = counts_df.where("id < 3").select(
        "id", HotKeys.in_counts(counts_df, ["id"]).pieces()
    )
    assert_rows(salt_counts_df, [(0, 65_536), (1, 16), (2, 1)])


def test_null_safe_lookup_matches_hot_null_key(unaided):
    df = create_df(unaided, [[None]] * 30 + [["a"], ["b"]], "key STRING")
    lookup_df = create_df(unaided, [(None, 1), ("a", 2)], "key STRING, value INT")
    joined_df = join_lookups(df, [Lookup(lookup_df, ["key"], null_matches_null=True)])
    assert_rows(joined_df, [(None, 1)] * 30 + [("a", 2), ("b", None)])


def test_lookup_broadcasts_only_below_size_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100kb")
    for num_rows, expect_broadcast in [(100, True), (100_000, False)]:
        lookup_df = materialize(
            session.range(num_rows).selectExpr("id", "xxhash64(id) AS value")
        )
        assert (
            "Broadcast" in get_query_plan(lookup(session.range(10), lookup_df, "id"))
        ) == expect_broadcast


def test_filter_known_checks_keys_independently_and_drops_nulls(spark):
    known_df = create_df(spark, [(1, 10, 3.0, 0), (2, 20, 3.0, 0), (None, 20, 3.0, 0)])
    df = create_df(
        spark, [(1, 20, 4.0, 5), (3, 10, 4.0, 5), (1, 30, 4.0, 5), (None, 20, 4.0, 5)]
    )
    assert_rows(filter_known(df, known_df, ["user_id", "item_id"]), [(1, 20, 4.0, 5)])


def test_prefix_sums_distribute_skewed_group_across_partitions(unaided):
    rng = random.Random(2)
    rows = [
        (rng.choice([0, rng.randrange(50)]), position, rng.randrange(9))
        for position in range(3_000)
    ]
    running_totals, expected = Counter(), []
    for group, position, value in rows:
        expected.append((group, position, value, running_totals[group]))
        running_totals[group] += value
    df = create_df(
        unaided, rng.sample(rows, len(rows)), "grp INT, place INT, value INT"
    )
    totals_df = add_exclusive_prefix_sums(
        df, ["grp"], ["place"], {"before": F.col("value")}
    )
    assert_rows(totals_df, expected)
    assert get_max_partition_fraction(totals_df.where("before >= 0")) < 1 / 4


def test_large_partitioned_write_avoids_small_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(partitioning, "MANY_SPLITS_BYTES", 0)
    df = spark.range(400, numPartitions=10).withColumn("source", F.col("id") % 4)
    partitioning.build_partitioned_writer(df, "source").parquet(str(tmp_path / "out"))
    assert len(list(tmp_path.rglob("part-*.parquet"))) == 4


def test_top_k_applies_partial_limit_before_shuffle(spark):
    top_df = get_top_k_per_group(
        spark.range(100).withColumn("grp", F.col("id") % 2), ["grp"], ["id"]
    )
    assert re.search(r"WindowGroupLimit.*Partial", get_query_plan(top_df))


@pytest.mark.parametrize(
    "job",
    [
        profiling.calendar_profiles,
        profiling.rating_quality_audit,
        effects.genre_tag_effects,
    ],
)
def test_jobs_push_down_filters_and_avoid_python_udfs(spark, odd_dir, job):
    plan = get_query_plan(job(spark, odd_dir))
    assert "PushedFilters: [IsNotNull" in plan
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)
    assert "title" not in plan
