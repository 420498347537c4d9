"""Genre-based user segmentation and personalized top-k recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.catalogue import genre_tags
from halfstar.functions.ratings import is_liked
from halfstar.learning.kmeans import sparse_kmeans
from halfstar.operators.joins import lookup
from halfstar.operators.partitioning import prepare_for_join
from halfstar.operators.ranking import TOP_K, get_top_k_per_group
from halfstar.operators.recommending import get_top_unrated
from halfstar.operators.tastes import genre_affinities
from halfstar.sources.scratch import materialize

NUM_SEGMENTS = 8
MIN_RATINGS_TO_SEGMENT = 20

# Implicit feedback weights: any rating signals interest, and a like is a stronger signal.
RATING_INTEREST_WEIGHT = 0.25
LIKE_INTEREST_WEIGHT = 1.25

# A user's candidates come from each genre they rated and from the global list, which gets a prior
# plus this fraction of the user's total interest. Tuned on a train/test split of the dev set.
GENERAL_PRIOR = 2.0
GENERAL_SHARE = 0.5

# Sentinel key for the global list of all movies. Tags are never empty, so it can't collide.
ALL_MOVIES = ""


def segment_users(
    ratings: DataFrame,
    movies: DataFrame,
    n_segments: int = NUM_SEGMENTS,
    min_ratings: int = MIN_RATINGS_TO_SEGMENT,
    seed: int = 0,
) -> DataFrame:
    """Run k-means on the genre affinities of users with at least ``min_ratings`` ratings.

    Returns ``(user_id, n, cluster)``. Users who haven't rated a tagged movie get the zero vector.
    """
    affinities = materialize(genre_affinities(ratings, movies))
    users = affinities.filter(F.isnull("tag") & (F.col("n") >= min_ratings)).select(
        "user_id", "n"
    )
    entries = affinities.join(users, "user_id", "left_semi")
    entries = entries.selectExpr(
        "user_id AS point", "tag AS dimension", "affinity AS value"
    )
    clusters = sparse_kmeans(materialize(entries), n_segments, seed)
    return users.join(clusters.withColumnRenamed("point", "user_id"), "user_id")


def recommend_top_k(
    ratings: DataFrame,
    movies: DataFrame,
    k: int = TOP_K,
    general_prior: float = GENERAL_PRIOR,
    general_share: float = GENERAL_SHARE,
) -> DataFrame:
    """Return each user's top ``k`` unrated items as ``(user_id, rank, item_id, score)``.

    The model learns each user's interest in each genre, and each movie's share of a genre's total
    interest. A movie's score is the maximum product of the two across the user's candidate lists.
    The overall top movies are therefore among the top movies of each list, so the result is exact
    without scoring every user-movie pair.
    """
    ratings = ratings.withColumn(
        "interest",
        F.when(is_liked(), LIKE_INTEREST_WEIGHT).otherwise(RATING_INTEREST_WEIGHT),
    )
    tags = F.coalesce(genre_tags(F.col("genres")), F.array())
    items = materialize(
        ratings.groupBy("item_id")
        .agg(F.sum("interest").alias("interest"))
        .join(movies, "item_id", "left")
        .select("item_id", "interest", F.array_append(tags, ALL_MOVIES).alias("lists"))
    )

    entries = _explode_interest_by_list(items)
    totals = prepare_for_join(
        entries.groupBy("list").agg(F.sum("interest").alias("total"))
    )
    is_general = F.col("list") == ALL_MOVIES
    user_interests = (
        _explode_interest_by_list(lookup(ratings, items.drop("interest"), "item_id"))
        .groupBy("user_id", "list")
        .agg(F.sum("interest").alias("interest"))
    )
    interest = F.col("interest")
    adjusted_interest = F.when(
        is_general, general_prior + general_share * interest
    ).otherwise(interest)
    user_weights = lookup(materialize(user_interests), totals, "list").select(
        "user_id", "list", (adjusted_interest / F.col("total")).alias("weight")
    )

    candidates = get_top_unrated(
        user_weights, entries.withColumnRenamed("interest", "score"), ratings, k
    )
    scored = candidates.groupBy("user_id", "item_id").agg(
        F.expr("max(weight * score) AS score")
    )
    recommendations = get_top_k_per_group(
        scored, ["user_id"], [F.desc("score"), "item_id"], k
    )
    return recommendations.select("user_id", "rank", "item_id", "score")


def _explode_interest_by_list(df: DataFrame) -> DataFrame:
    """Explode ``lists``, splitting ``interest`` evenly by genre. The global list gets it in full."""
    divisor = F.when(F.col("list") == ALL_MOVIES, 1).otherwise(F.size("lists") - 1)
    exploded = df.withColumn("list", F.explode("lists"))
    return exploded.withColumn("interest", F.col("interest") / divisor).drop("lists")
