"""Data profiling jobs that run on the rating history before any model is fitted."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfstar.functions.metrics import round_for_ranking
from halfstar.functions.ratings import (
    RATING_COLUMNS,
    is_valid_rating_row,
    is_in_rating_range,
)
from halfstar.operators import profiles
from halfstar.operators.joins import enrich, union_all
from halfstar.session import run_concurrently
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import read_table, read_valid_ratings

AUDIENCE_TIME_ZONE = "America/New_York"


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the movie title and genres to every rating, including invalid rows."""
    return enrich(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")
    )


def preview_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten ratings by user, item, timestamp and rating, with title and genres."""
    preview = materialize(profiles.get_preview(read_valid_ratings(spark, data_dir)))
    movies = read_table(spark, data_dir, "movies")
    # Broadcast in both joins to avoid shuffling the catalogue. Each holds at most ten items.
    preview_movies = movies.join(F.broadcast(preview), "item_id", "left_semi")
    joined = preview.join(F.broadcast(preview_movies), "item_id", "left")
    return joined.select(*preview.columns, "title", "genres")


def rating_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of counts for the data quality issues that would break or bias a fit."""
    ratings = read_table(spark, data_dir, "ratings")
    valid_ratings = ratings.filter(is_valid_rating_row())
    validity_counts = ratings.agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.isnull("user_id")).alias("null_user"),
        F.count_if(F.isnull("item_id")).alias("null_item"),
        F.count_if(F.isnull("rating")).alias("null_rating"),
        F.count_if(F.isnull("ts")).alias("null_ts"),
        F.count_if(~is_in_rating_range(F.col("rating"))).alias("off_scale"),
        F.count_if(is_valid_rating_row()).alias("n_valid"),
    )
    duplicate_counts = (
        valid_ratings.groupBy(*RATING_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .groupBy("user_id", "item_id")
        .agg(F.sum("copies").alias("n"), F.count("*").alias("n_distinct"))
        .selectExpr(
            "sum(n - n_distinct) AS exact_copies",
            "count_if(n_distinct > 1) AS repeated_pairs",
        )
    )
    catalogue = read_table(spark, data_dir, "movies").selectExpr(
        "item_id", "coalesce(genres, '') = '' AS lacks_genres"
    )
    missing_metadata_counts = (
        profiles.aggregate_ratings(valid_ratings, "item_id")
        .join(catalogue, "item_id", "left")
        .selectExpr(
            "sum(n) FILTER (WHERE lacks_genres IS NULL) AS unlisted",
            "sum(n) FILTER (WHERE lacks_genres) AS no_genres",
        )
    )
    counts = union_all([validity_counts, duplicate_counts, missing_metadata_counts])
    return counts.selectExpr(
        *(f"coalesce(max({name}), 0) AS {name}" for name in counts.columns)
    )


def matrix_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, mean and sparsity of the user-item rating matrix."""
    return profiles.compute_density(read_valid_ratings(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add UTC timestamp, date, year, month, week, weekday and hour columns to each rating."""
    return profiles.add_calendar_columns(read_valid_ratings(spark, data_dir))


def calendar_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean at seven calendar grains, from second to year."""
    return profiles.build_calendar_profile(read_valid_ratings(spark, data_dir))


def local_time_profile(
    spark: SparkSession, data_dir: str, zone: str = AUDIENCE_TIME_ZONE
) -> DataFrame:
    """Compute the rating count and mean by year, month, week, weekday and hour in local time."""
    ratings = read_valid_ratings(spark, data_dir)
    profile = profiles.build_grain_profiles(ratings, profiles.POOLED_GRAINS, zone)
    return profile.withColumn("level", F.col("level").cast("int"))


def calendar_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of mean ratings for each calendar grain."""
    return profiles.compute_calendar_histograms(calendar_profiles(spark, data_dir))


def calendar_grain_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the six calendar grains by the stddev of their mean ratings to pick the next effect."""
    spread_window = Window.orderBy(round_for_ranking(F.col("spread")).desc(), "grain")
    return (
        profiles.build_grain_profiles(read_valid_ratings(spark, data_dir))
        .groupBy("grain")
        .agg(
            F.count("*").alias("n_groups"),
            F.min("mean_rating").alias("min_mean"),
            F.max("mean_rating").alias("max_mean"),
            F.stddev_samp("mean_rating").alias("spread"),
        )
        .filter("n_groups >= 2")
        .withColumn("position", F.row_number().over(spread_window))
    )


def effect_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of item means, item effects and user effects."""
    return profiles.compute_effect_histograms(
        *profiles.build_item_and_user_profiles(read_valid_ratings(spark, data_dir))
    )


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by mean rating, including ties, with their rating counts."""
    users = profiles.build_group_profile(read_valid_ratings(spark, data_dir), "user_id")
    return profiles.get_highest_rating_users(users)


def bottom_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten lowest-rated titles, including ties, with their rating counts."""
    items = profiles.aggregate_ratings(read_valid_ratings(spark, data_dir), "item_id")
    return profiles.get_lowest_rated_titles(_join_titles(spark, data_dir, items))


def support_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare top-user and bottom-title rating counts with averages to motivate regularization."""
    items, users = profiles.build_item_and_user_profiles(
        read_valid_ratings(spark, data_dir)
    )
    top, bottom = run_concurrently(
        spark,
        lambda: profiles.get_highest_rating_users(users),
        lambda: profiles.get_lowest_rated_titles(_join_titles(spark, data_dir, items)),
    )
    return profiles.compare_support("user", top, users).unionByName(
        profiles.compare_support("item", bottom, items)
    )


def _join_titles(spark: SparkSession, data_dir: str, items: DataFrame) -> DataFrame:
    """Left-join movie titles. Both sides have one row per item, so the join can't be skewed."""
    titles = read_table(spark, data_dir, "movies").select("item_id", "title")
    return items.join(titles, "item_id", "left")
