from pyspark.sql import functions as F

from halfstar.operators import profiles
from halfstar.operators.histograms import compute_histograms
from halfstar.operators.ranking import get_top_k_with_ties
from tests.support import assert_rows, create_df

VALUES_SCHEMA = "series STRING, value DOUBLE"


def test_bins_are_centred_right_closed_and_kept_when_empty(spark):
    values = [("a", x) for x in (1.0, 2.0, 2.5, 3.0, 5.0)] + [("flat", 3.0)] * 2
    expected = [("a", i, 0.5 + i, 1.5 + i, n) for i, n in enumerate([1, 2, 1, 0, 1])]
    histograms_df = compute_histograms(create_df(spark, values, VALUES_SCHEMA), bins=5)
    assert_rows(histograms_df, [*expected, ("flat", 0, 2.95, 3.05, 2)])


def test_ties_share_a_rank_and_only_first_k_rows_are_flagged(spark):
    scores_df = create_df(
        spark,
        [("b", 1.0), (None, 2.0), ("a", 2.0), ("c", 2.0), ("d", 3.0)],
        VALUES_SCHEMA,
    )
    lowest_df = get_top_k_with_ties(
        scores_df, "value", "series", k=2, descending=False
    ).drop("value")
    assert_rows(
        lowest_df, [("b", 1, True), ("a", 2, True), ("c", 2, False), (None, 2, False)]
    )
    highest_df = get_top_k_with_ties(scores_df, "value", "series", k=4).drop("value")
    assert_rows(
        highest_df, [("d", 1, True), ("a", 2, True), ("c", 2, True), (None, 2, True)]
    )


def test_support_includes_all_tied_top_users(spark):
    ratings_by_user = {1: [5.0, 4.0], 2: [4.0, 2.0], 3: [4.5, 3.0, 1.0], 4: [4.5]}
    ratings_df = create_df(
        spark,
        [(user, 1, r, 0) for user, ratings in ratings_by_user.items() for r in ratings],
    )
    users_df = profiles.build_group_profile(ratings_df, "user_id")
    top_users_df = profiles.get_highest_rating_users(users_df, k=1)
    assert_rows(
        profiles.compare_support("user", top_users_df, users_df),
        [("user", 2, 1.5, 2.0)],
    )


def test_mean_counts_round_half_to_even(spark):
    groups_df = create_df(spark, [[1]] * 7 + [[2]], "n BIGINT")
    assert (
        profiles.compare_support("user", groups_df, groups_df).first().overall_mean_n
        == 1.12
    )


def test_sparsity_is_derived_from_rounded_density(spark):
    ratings_df = create_df(
        spark, [(1, 1, 2.0, 0), (1, 1, 2.0, 0), (2, 2, 3.0, 0), (2, 3, 5.0, 0)]
    )
    assert_rows(
        profiles.compute_density(ratings_df), [(4, 3.0, 2, 3, 6, 2 / 3, 0.667, 33.3)]
    )


def test_min_rating_count_applies_to_pooled_grains_but_not_dates(spark):
    counts_by_hour = {0: 99, 1: 100, 2: 101}
    ratings_df = create_df(
        spark,
        [
            (1, 1, 3.0, hour * 90_000)
            for hour, n in counts_by_hour.items()
            for _ in range(n)
        ],
    )
    profile_df = profiles.build_grain_profiles(ratings_df, ["date", "hour"])
    counts_df = profile_df.groupBy("grain").agg(F.count("*"), F.min("n"))
    assert_rows(counts_df, [("date", 3, 99), ("hour", 2, 100)])
