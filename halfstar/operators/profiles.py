"""Profile ratings: size, sparsity, extremes and calendar patterns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions import calendar
from halfstar.operators.histograms import compute_histograms
from halfstar.operators.joins import union_all
from halfstar.operators.ranking import TOP_K, get_top_k, get_top_k_with_ties
from halfstar.session import run_concurrently
from halfstar.sources.scratch import materialize

# Groups of these grains need MIN_SUPPORT ratings to be reported. Instants and dates are exempt.
POOLED_GRAINS = ("year", "month", "week", "weekday", "hour")
MIN_SUPPORT = 100

EFFECT_BINS = 30
CALENDAR_BINS = 20


def get_preview(df: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the first ``k`` ratings by user, item, time and rating, with their ``position``."""
    return get_top_k(df, ["user_id", "item_id", "ts", "rating"], k)


def mean_rating(df: DataFrame) -> float | None:
    """Return the mean of all ratings, which is also the simplest model."""
    return df.agg(F.avg("rating")).first()[0]


def compute_density(df: DataFrame) -> DataFrame:
    """Return one row with the size, mean and sparsity of the user-item matrix.

    Duplicate ratings are counted. ``n_cells`` is null on 64-bit overflow; the densities are not.
    """
    stats_df = df.agg(
        F.count("*").alias("n_ratings"),
        F.avg("rating").alias("mu"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
    )
    raw_density = F.try_divide(
        "n_ratings", F.col("n_users").cast("double") * F.col("n_items")
    )
    rounded_density = F.bround(raw_density, 3)
    return stats_df.withColumns(
        {
            "n_cells": F.try_multiply("n_users", "n_items"),
            "raw_density": raw_density,
            "density": rounded_density,
            "pct_missing": F.bround(100 * (1 - rounded_density), 2),
        }
    )


def aggregate_ratings(df: DataFrame, *keys: str) -> DataFrame:
    """Compute the count ``n`` and ``rating_sum`` per key, used to derive means and effects."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("n"), F.sum("rating").alias("rating_sum")
    )


def roll_up(totals_df: DataFrame, *keys: str) -> DataFrame:
    """Roll up :func:`aggregate_ratings` totals to a coarser grain."""
    return totals_df.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.sum("rating_sum").alias("rating_sum")
    )


def add_mean_rating(totals_df: DataFrame) -> DataFrame:
    """Add ``mean_rating`` to :func:`aggregate_ratings` totals; it is null for an empty group."""
    return totals_df.withColumn("mean_rating", F.try_divide("rating_sum", "n"))


def compute_global_mean(totals_df: DataFrame) -> float | None:
    """Compute the global mean rating from :func:`aggregate_ratings` totals."""
    return totals_df.selectExpr("try_divide(sum(rating_sum), sum(n))").first()[0]


def centre_totals(totals_df: DataFrame) -> DataFrame:
    """Add ``mean_rating`` and centred ``resid_sum`` and ``raw_effect`` to materialized totals."""
    mu = F.lit(compute_global_mean(totals_df)).cast("double")
    return add_mean_rating(totals_df).withColumns(
        {
            "resid_sum": F.col("rating_sum") - F.col("n") * mu,
            "raw_effect": F.col("mean_rating") - mu,
        }
    )


def build_group_profile(df: DataFrame, key: str) -> DataFrame:
    """Materialize totals per key in one pass over the ratings and apply :func:`centre_totals`."""
    return centre_totals(materialize(aggregate_ratings(df, key)))


def build_item_and_user_profiles(df: DataFrame) -> list[DataFrame]:
    """Run :func:`build_group_profile` concurrently for items and users."""
    return run_concurrently(
        df.sparkSession,
        lambda: build_group_profile(df, "item_id"),
        lambda: build_group_profile(df, "user_id"),
    )


def get_highest_rating_users(users_df: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the ``k`` highest-rating users from :func:`build_group_profile`, including ties."""
    top_df = get_top_k_with_ties(users_df, "mean_rating", "user_id", k)
    return top_df.selectExpr("user_id", "raw_effect AS effect", "n", "rank", "shown")


def get_lowest_rated_titles(totals_df: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the ``k`` lowest-rated titles from :func:`aggregate_ratings` totals, including ties.

    Requires a ``title`` column. Items that share a title form one group, as do all untitled items.
    """
    titles_df = centre_totals(materialize(roll_up(totals_df, "title")))
    bottom_df = get_top_k_with_ties(
        titles_df, "mean_rating", "title", k, descending=False
    )
    return bottom_df.selectExpr("title", "raw_effect AS effect", "n", "rank", "shown")


def compare_support(
    entity: str, extremes_df: DataFrame, groups_df: DataFrame
) -> DataFrame:
    """Return one row comparing the mean ``n`` of the extreme groups with that of all groups."""
    counts_df = union_all(
        [extremes_df.selectExpr("n AS extreme"), groups_df.selectExpr("n AS overall")]
    )
    return counts_df.agg(
        F.lit(entity).alias("entity"),
        F.count("extreme").alias("n_extreme"),
        F.bround(F.avg("extreme"), 2).alias("extreme_mean_n"),
        F.bround(F.avg("overall"), 2).alias("overall_mean_n"),
    )


def compute_effect_histograms(items_df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Compute histograms of item means, item effects and user effects from two group profiles."""
    series_dfs = [
        items_df.selectExpr("'item_mean' AS series", "mean_rating AS value"),
        items_df.selectExpr("'item_effect' AS series", "raw_effect AS value"),
        users_df.selectExpr("'user_effect' AS series", "raw_effect AS value"),
    ]
    return compute_histograms(union_all(series_dfs), EFFECT_BINS)


def add_calendar_columns(df: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Add the ``rated_at`` timestamp and ``date`` in UTC, and the other grains in ``timezone``."""
    ts = F.col("ts")
    local_parts = calendar.calendar_parts(
        calendar.to_local_seconds(ts, timezone), POOLED_GRAINS
    )
    return df.withColumns(
        {
            "rated_at": calendar.to_utc_datetime(ts),
            "date": calendar.date(ts),
            **local_parts,
        }
    )


def build_grain_profiles(
    df: DataFrame,
    grains: Sequence[str] = tuple(calendar.GRAINS),
    timezone: str = "UTC",
    min_support: int = MIN_SUPPORT,
) -> DataFrame:
    """Return ``(grain, level, n, mean_rating)`` in ``timezone`` local time, with string levels.

    Ratings are aggregated by hour once, and every grain is rolled up from that small table.
    """
    local_seconds = calendar.to_local_seconds(F.col("ts"), timezone)
    hour_start = (
        F.floor(local_seconds / calendar.SECONDS_PER_HOUR) * calendar.SECONDS_PER_HOUR
    )
    hourly_df = aggregate_ratings(df.withColumn("ts", hour_start), "ts")
    parts = calendar.calendar_parts(F.col("ts"), grains)
    levels_df = hourly_df.withColumns(
        {grain: part.cast("string") for grain, part in parts.items()}
    )
    unpivoted_df = levels_df.unpivot(
        ["n", "rating_sum"], list(grains), "grain", "level"
    )
    return (
        add_mean_rating(roll_up(unpivoted_df, "grain", "level"))
        .filter(~F.col("grain").isin(*POOLED_GRAINS) | (F.col("n") >= min_support))
        .drop("rating_sum")
    )


def build_calendar_profile(df: DataFrame) -> DataFrame:
    """Return :func:`build_grain_profiles` in UTC, plus an 'instant' grain with per-second levels."""
    instants_df = add_mean_rating(aggregate_ratings(df, "ts")).selectExpr(
        "'instant' AS grain", "string(ts) AS level", "n", "mean_rating"
    )
    return instants_df.unionByName(build_grain_profiles(df))


def compute_calendar_histograms(profile_df: DataFrame) -> DataFrame:
    """Compute a histogram of group means for each grain in a calendar profile."""
    return compute_histograms(
        profile_df.selectExpr("grain AS series", "mean_rating AS value"), CALENDAR_BINS
    )
