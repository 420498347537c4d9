import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.llm.query_batches import query_batches
from halfstar.llm.search import ColumnarVectors, quantize, find_top_matches
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_rows, create_df

VECTORS_SCHEMA = "vec_id LONG, vector ARRAY<LONG>"


def reference_matches(queries, candidates, k):
    def filter_valid(rows):
        return [
            (i, v) for i, v in rows if i is not None and v is not None and None not in v
        ]

    min_vector_by_id = dict(sorted(filter_valid(queries), reverse=True))
    for query_id, query in min_vector_by_id.items():
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in filter_valid(candidates)
            if vec_id != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -neg_score


def test_blocked_search_with_pruning_matches_brute_force(spark):
    rng = random.Random(1)
    rows = [(i, [rng.randint(-3, 3) for _ in range(50)]) for i in range(300)]
    rows += [(i, rows[10][1]) for i in range(300, 450)]
    rows += [(500, None), (510, [1, None]), (520, []), (530, [0] * 50), (540, [9] * 3)]
    rows += [(None, [9] * 50), rows[20], (30, [-3] * 70)]
    queries = [row for row in rows if not (row[0] or 0) % 10]
    queries_df, candidates_df = (
        with_clashing_columns(create_df(spark, r, VECTORS_SCHEMA))
        for r in (queries, rows)
    )
    assert_rows(
        find_top_matches(queries_df, candidates_df, 5, 10_000, 2_000),
        reference_matches(queries, rows, 5),
    )


def test_scores_beyond_double_precision_are_exact(spark):
    rows = [(i, [2**28 + i % 3] * 20 + [i]) for i in range(12)]
    vectors_df = create_df(spark, rows, VECTORS_SCHEMA)
    assert_rows(
        find_top_matches(vectors_df, vectors_df, 3), reference_matches(rows, rows, 3)
    )


def test_search_includes_vectors_with_large_norms(spark):
    rows = [
        (1, [256, 0]),
        (2, [256 * 20_000_000, 0]),
        (3, [5, 2**62]),
        (4, [-(2**62), 1]),
    ]
    queries = [rows[0], (5, [1, -1])]
    result_df = find_top_matches(
        create_df(spark, queries, VECTORS_SCHEMA),
        create_df(spark, rows, VECTORS_SCHEMA),
        2,
    )
    assert_rows(result_df, reference_matches(queries, rows, 2))


def test_raises_when_returned_score_overflows_64_bits(spark):
    vectors_df = create_df(spark, [(1, [2**40]), (2, [2**40])], VECTORS_SCHEMA)
    with pytest.raises(Exception, match="exceeds 64 bits"):
        find_top_matches(vectors_df, vectors_df, 1)


def test_batches_respect_size_limit_and_deduplicate_queries(spark):
    queries_df = spark.range(300).selectExpr("id % 200 AS size")
    batches = [
        batch["size"].to_pylist()
        for batch in query_batches(queries_df, F.col("size"), 5_000)
    ]
    assert sorted(sum(batches, [])) == list(range(200))
    assert max(map(sum, batches)) <= 5_000 and len(batches) <= 5


def test_few_or_no_candidates(spark):
    small_df = create_df(spark, [(1, [2]), (2, [-3])], VECTORS_SCHEMA)
    empty_df = create_df(spark, [], VECTORS_SCHEMA)
    assert_rows(find_top_matches(small_df, small_df, 5), [(1, 1, 2, -6), (2, 1, 1, -6)])
    assert (
        find_top_matches(small_df, empty_df, 5).isEmpty()
        and find_top_matches(empty_df, small_df, 5).isEmpty()
    )


def test_bounds_prune_most_candidates():
    vectors = np.random.default_rng(0).normal(0, 30, (4_000, 64)).round()
    columnar_vectors = ColumnarVectors.of(np.arange(4_000), vectors)
    assert 5 <= len(columnar_vectors.survivors(columnar_vectors, 0, 5)) < 1_000


def test_quantize_floors_and_maps_non_finite_values_to_null(spark):
    df = create_df(
        spark, [([0.5, -0.001, math.nan, -math.inf, None],)], "v ARRAY<FLOAT>"
    )
    assert df.select(quantize(F.col("v"), 256)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
    ]
