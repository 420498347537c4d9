"""Readers that load shared job inputs from a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.joins import enrich
from halfstar.operators.partitioning import fits_broadcast, ensure_parallelism
from halfstar.operators.splits import (
    Split,
    StudySplits,
    build_holdout_split,
    build_study_splits,
)
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import read_table, read_valid_ratings


def read_ratings_with_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid ratings with their genres, materializing the result if the join shuffles."""
    genres = read_table(spark, data_dir, "movies").select("item_id", "genres")
    ratings = enrich(read_valid_ratings(spark, data_dir), genres, "genres")
    return ratings if fits_broadcast(genres) else materialize(ratings)


def read_ratings_for_split(
    spark: SparkSession, data_dir: str, genres: bool = False
) -> DataFrame:
    """Read valid ratings, partitioned so a split can hash and materialize them in one pass."""
    ratings = ensure_parallelism(read_valid_ratings(spark, data_dir))
    return (
        enrich(ratings, read_table(spark, data_dir, "movies"), "genres")
        if genres
        else ratings
    )


def read_holdout(spark: SparkSession, data_dir: str, genres: bool = False) -> Split:
    """Read the ratings and split them into dev (``fit``) and validation (``held``) sets."""
    return build_holdout_split(read_ratings_for_split(spark, data_dir, genres))


def read_splits(
    spark: SparkSession, data_dir: str, genres: bool = False
) -> StudySplits:
    """Read the ratings and split them into dev, validation, train and test sets."""
    return build_study_splits(read_ratings_for_split(spark, data_dir, genres))
