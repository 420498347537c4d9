import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm.codes import decode_vectors, encode_vectors, train_quantizer
from halfstar.llm.orchard import Codebook
from tests.llm.corpus import with_clashing_columns
from tests.llm.test_search import VECTORS_SCHEMA
from tests.support import assert_rows, create_df

DENSE_POINTS = st.lists(st.tuples(*[st.integers(-3, 3)] * 2), min_size=1, max_size=20)


def reference_nearest(point, entries):
    """Return ``(squared distance, index)`` of the nearest codebook entry by brute force."""
    return min(
        (sum((a - b) ** 2 for a, b in zip(point, e)), i) for i, e in enumerate(entries)
    )


def reference_codes(rows, n_subspaces, n_entries, n_iterations):
    """Return the product quantization codebooks and ``(vec_id, code, error)`` per valid row."""
    valid_rows = sorted(
        (i is None, i or 0, v, i) for i, v in rows if v is not None and None not in v
    )
    sub_dim = -(-max(len(row[2]) for row in valid_rows) // n_subspaces)
    padded = [
        row[2] + [0] * (n_subspaces * sub_dim - len(row[2])) for row in valid_rows
    ]
    codebooks, nearest = [], []
    for subspace in range(n_subspaces):
        points = [
            vector[subspace * sub_dim : (subspace + 1) * sub_dim] for vector in padded
        ]
        centroids = points[:n_entries]
        for _ in range(n_iterations):
            labels = [reference_nearest(point, centroids)[1] for point in points]
            for cluster in set(labels):
                members = [
                    point for point, label in zip(points, labels) if label == cluster
                ]
                centroids[cluster] = [
                    sum(column) // len(members) for column in zip(*members)
                ]
        codebooks.append(centroids)
        nearest.append([reference_nearest(point, centroids) for point in points])
    encoded = [(row[3], *zip(*matches)) for row, *matches in zip(valid_rows, *nearest)]
    return codebooks, [
        (i, bytes(code), sum(distances)) for i, distances, code in encoded
    ]


@settings(deadline=None, derandomize=True, max_examples=300)
@given(DENSE_POINTS, DENSE_POINTS)
def test_nearest_matches_brute_force_including_ties(entries, points):
    result = Codebook.of(np.array(entries)).nearest(np.array(points))
    assert list(zip(result.distance, result.index)) == [
        reference_nearest(p, entries) for p in points
    ]


def test_nearest_prunes_most_entries_for_clustered_points():
    rng = np.random.default_rng(0)
    entries = rng.integers(-1_000, 1_000, (256, 4))
    points = entries[rng.integers(0, 256, 2_000)] + rng.integers(-50, 50, (2_000, 4))
    assert Codebook.of(entries).nearest(points).visited.mean() < 0.1


@pytest.mark.parametrize("parts, n_entries, rounds", [(8, 16, 6), (3, 5, 2)])
def test_training_and_encoding_match_reference_k_means(spark, parts, n_entries, rounds):
    rng = random.Random(parts)
    rows = [(i, [rng.randint(-9, 9) for _ in range(16)]) for i in range(-3, 200)]
    rows += [(i, rows[1][1]) for i in range(300, 400)] + [rows[0], (0, [1] * 16)]
    rows += [(-9, None), (-8, [1, None]), (-7, []), (500, [7] * 3), (None, [9] * 16)]
    vectors = with_clashing_columns(
        create_df(spark, rng.sample(rows, len(rows)), VECTORS_SCHEMA)
    )
    codebooks, expected = reference_codes(rows, parts, n_entries, rounds)
    quantizer = train_quantizer(vectors, parts, n_entries, rounds)
    assert quantizer.entries.tolist() == codebooks
    assert_rows(encode_vectors(vectors, quantizer), expected)


def test_large_components_stay_exact_and_error_is_null_only_on_overflow(spark):
    rows = [
        (0, [2**62, 0]),
        (1, [-(2**63), 1]),
        (2, [2**62 + 3, 5]),
        (3, [-(2**62), 0]),
    ]
    vectors = create_df(spark, rows, VECTORS_SCHEMA)
    codebooks, encoded = reference_codes(rows, 1, 2, 2)
    quantizer = train_quantizer(vectors, 1, 2, 2)
    assert quantizer.entries.tolist() == codebooks
    expected = [
        (i, code, error if error < 2**63 else None) for i, code, error in encoded
    ]
    assert_rows(encode_vectors(vectors, quantizer), expected)


def test_round_trip_is_lossless_with_fewer_vectors_than_entries(spark):
    rows = [(i, [i * j - 20 for j in range(16)]) for i in range(5)]
    quantizer = train_quantizer(vectors := create_df(spark, rows, VECTORS_SCHEMA))
    null_codes = create_df(
        spark, [(9, None, None)], "vec_id LONG, code BINARY, error LONG"
    )
    decoded = decode_vectors(
        encode_vectors(vectors, quantizer).union(null_codes), quantizer
    )
    assert quantizer.entries.shape == (8, 5, 2)
    assert sorted(map(tuple, decoded.collect())) == [*rows, (9, None)]


def test_no_valid_vectors(spark):
    for vectors in (
        create_df(spark, rows, VECTORS_SCHEMA)
        for rows in ([], [(1, None), (2, [None])])
    ):
        quantizer = train_quantizer(vectors)
        assert (
            quantizer.entries.size == 0 and encode_vectors(vectors, quantizer).isEmpty()
        )
