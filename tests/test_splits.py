import random
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from halfstar.operators import partitioning, selection
from halfstar.operators.sampling import (
    SamplingColumns,
    compute_quartile_strata,
    flag_stratified_sample,
)
from halfstar.operators.splits import compute_split_coverage, build_study_splits
from tests import brute_force, odd_tables
from tests.support import assert_rows, create_df, get_query_plan

ID_STRATEGY = st.integers(0, 4)
RATING_ROWS_STRATEGY = st.lists(
    st.tuples(
        ID_STRATEGY,
        ID_STRATEGY,
        st.integers(1, 10).map(lambda half_stars: half_stars / 2),
        st.integers(-1, 1),
    ),
    min_size=1,
    max_size=60,
)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(rows=RATING_ROWS_STRATEGY, seed=st.integers(-3, 3), partitions=st.integers(1, 4))
def test_stratified_sample_matches_hash_sorted_reference(spark, rows, seed, partitions):
    flagged_df = flag_stratified_sample(
        create_df(spark, rows).repartition(partitions), seed
    )
    assert_rows(flagged_df, brute_force.stratified_sample(rows, seed))


def test_multi_pass_sampling_is_exact_for_continuous_ratings(spark, monkeypatch):
    monkeypatch.setattr(selection, "BUCKETS", 16)
    rng = random.Random(1)
    rows = [(user_id, 1, rng.uniform(0.5, 5), 0) for user_id in range(203)]
    flagged_df = flag_stratified_sample(create_df(spark, rows), 7, Fraction(1, 3))
    assert_rows(flagged_df, brute_force.stratified_sample(rows, 7, Fraction(1, 3)))


def test_duplicates_at_cutoff_are_split_between_train_and_holdout(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "COPIES_PER_TASK", 40)
    session = spark.newSession()
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "8")
    rows = [(1, 1, 3.0, 0)] * 995
    flagged_df = flag_stratified_sample(create_df(session, rows), 1)
    assert_rows(flagged_df.groupBy("held").count(), [(True, 100), (False, 895)])
    max_partition_rows = (
        flagged_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_partition_rows < len(rows) / 3


def test_stratified_sample_avoids_sort_and_shuffle(spark):
    plan = get_query_plan(
        flag_stratified_sample(
            create_df(spark, [(u, 1, 1.0 + u % 5, 0) for u in range(50)]), 1
        )
    )
    assert not any(operator in plan for operator in ["Sort", "Window", "Exchange"])


def test_equal_quartiles_merge_strata(spark):
    strata = compute_quartile_strata(
        create_df(spark, [(1, 1, r, 0) for r in [1.0, *[4.0] * 7, 5.0]])
    )
    assert (strata.cuts, strata.sizes) == ((4.0,), (8, 1))


@pytest.mark.parametrize("share", [0, Fraction(11, 10)])
def test_invalid_sample_fraction_is_rejected(spark, share):
    with pytest.raises(ValueError, match="share"):
        flag_stratified_sample(create_df(spark, []), 1, share)


def test_order_statistics_are_exact_despite_wrong_initial_bounds(spark):
    id_col = F.col("id")
    stats = selection.compute_order_statistics(
        spark.range(100),
        id_col % 2,
        id_col * id_col,
        lambda n: [n - 2],
        {0: (-9, -1), 1: (1, 9)},
    )
    assert {group: by_rank[48].value for group, by_rank in stats.items()} == {
        0: 96**2,
        1: 97**2,
    }


def test_order_statistics_at_search_bounds_are_found_in_one_pass(spark, monkeypatch):
    passes = []
    original_buckets_at = selection._buckets_at
    monkeypatch.setattr(
        selection,
        "_buckets_at",
        lambda *args: passes.append(1) or original_buckets_at(*args),
    )
    stats = selection.compute_order_statistics(
        spark.range(100),
        F.lit(0),
        F.col("id"),
        lambda n: [F.lit(10), F.lit(20)],
        {0: (10, 20)},
    )
    assert (stats[0][10].value, stats[0][20].value, len(passes)) == (10, 20, 1)


def test_nested_splits_reassign_or_drop_unseen_rows_and_preserve_extra_columns(spark):
    rows = [(*row, None if row[1] % 3 else "Spy") for row in odd_tables.valid_ratings()]
    schema = "user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT, genres STRING"
    splits = build_study_splits(create_df(spark, rows, schema))
    for actual_df, expected in zip(
        vars(splits).values(), brute_force.study_splits(rows), strict=True
    ):
        assert_rows(actual_df.drop("date"), expected)
    assert compute_split_coverage(splits.dev, splits.validation) == (len(rows), 0)
    assert splits.train.count() + splits.test.count() < splits.dev.count()


def test_split_coverage_distinguishes_user_and_item_with_same_id(spark):
    train_df = create_df(spark, [(1, 2, 3.0, 0)])
    holdout_df = create_df(spark, [(2, 1, 3.0, 0), (2, 2, 3.0, 0)])
    assert compute_split_coverage(train_df, holdout_df) == (3, 2)


def test_any_numeric_column_can_be_stratified(spark):
    rows = [(0, 0, (-1) ** key * 7 ** (key % 19) + key, key) for key in range(203)]
    df = create_df(spark, rows, "a INT, b INT, `net amount` BIGINT, key INT")
    flagged_df = flag_stratified_sample(
        df, 3, columns=SamplingColumns("net amount", ("key",))
    )
    assert_rows(flagged_df, brute_force.stratified_sample(rows, 3, identity=[3]))
