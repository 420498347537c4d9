"""Tests for broadcast sizing: driver memory use depends on in-memory size, not file size."""

import threading
from halfstar.operators.factors import CALENDAR_FACTORS, GENRES, ITEM, USER
from halfstar.operators.joins import enrich, lookup, join_lookups
from halfstar.operators.partitioning import is_within_broadcast_threshold
from halfstar.sources.scratch import materialize
from tests.support import get_query_plan


def test_highly_compressed_tag_arrays_are_not_broadcast(spark):
    tags_expr = "array('Drama', 'Farce', 'Ghost') AS tags"
    movies_df = materialize(
        spark.range(1_200_000).selectExpr("id AS item_id", tags_expr)
    )
    assert is_within_broadcast_threshold(movies_df)
    assert "Broadcast" not in get_query_plan(
        lookup(spark.range(9).toDF("item_id"), movies_df, "item_id")
    )


def test_large_movie_table_broadcasts_genres_but_not_titles(spark):
    columns = (
        "xxhash64(id) AS item_id",
        "repeat('Harbor ', 5) AS title",
        "'Drama' AS genres",
    )
    movies_df = materialize(spark.range(1_200_000).selectExpr(*columns))
    items_df = spark.range(9).toDF("item_id")
    assert is_within_broadcast_threshold(movies_df)
    assert "Broadcast" not in get_query_plan(enrich(items_df, movies_df))
    assert "Broadcast" in get_query_plan(enrich(items_df, movies_df, "genres"))


def test_large_user_lookup_with_null_factor_columns_is_not_broadcast(spark):
    null_columns = [
        f"string(NULL) AS {factor.column}"
        for factor in (ITEM, GENRES, *CALENDAR_FACTORS)
    ]
    columns = "xxhash64(id) AS user_id", "sqrt(id) AS effect", *null_columns
    user_lookup = USER.lookup(
        materialize(spark.range(2_500_000).selectExpr(*columns)), "effect"
    )
    assert is_within_broadcast_threshold(user_lookup.table)
    assert "Broadcast" not in get_query_plan(
        join_lookups(spark.range(9).toDF("user_id"), [user_lookup])
    )
