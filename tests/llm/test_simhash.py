import random

import numpy as np
import pytest
import xxhash

from halfstar.llm.components import roots
from halfstar.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from halfstar.llm.vantage import build_trees, find_spanning_edges
from halfstar.sources.scratch import materialize
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    random_text,
    with_clashing_columns,
    words,
)
from tests.support import assert_rows, create_df


def reference_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    tokens = [
        w for w in lowered.translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w
    ]
    shingles = (
        [" ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_components(vertices, edges):
    parent = {vertex: vertex for vertex in vertices}

    def find(vertex):
        while parent[vertex] != vertex:
            parent[vertex] = parent[parent[vertex]]
            vertex = parent[vertex]
        return vertex

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {vertex: find(vertex) for vertex in vertices}


def pairs_within_radius(points, radius):
    values = np.array(points, np.int64).view(np.uint64)
    a, b = np.nonzero(np.triu(np.bitwise_count(values[:, None] ^ values) <= radius, 1))
    return [(points[i], points[j]) for i, j in zip(a, b)]


def signed(value):
    return value - (value >> 63 << 64)


def corpus():
    rng = random.Random(1)
    rows = [(i, random_text(rng, 30)) for i in range(20)]
    mutated_words = words(rng, 900)
    for doc_id in range(60, 20, -1):
        mutated_words[rng.randrange(900)] = "changed"
        rows.append((doc_id, " ".join(mutated_words)))
    return [
        *rows,
        (70, rows[3][1].replace("a", "A").replace(" ", "\r\n")),
        *edge_case_rows(rng),
    ]


def expected_groups(rows):
    fingerprints = [signed(reference_fingerprint(text)) for _, text in rows]
    components = reference_components(
        fingerprints, pairs_within_radius(fingerprints, 3)
    )
    ids = [
        [i for (i, _), q in zip(rows, fingerprints) if components[q] == components[p]]
        for p in fingerprints
    ]
    min_ids = [min((i for i in group if i is not None), default=None) for group in ids]
    return [
        (row[0], p, min_id, components[p])
        for row, p, min_id in zip(rows, fingerprints, min_ids)
    ]


@pytest.mark.parametrize(
    "text", ["", " \n", "One", "a\x0bB", "É é\xa0x\x1cy z", "a b c " * 30_000]
)
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) == reference_fingerprint(text)


def test_groups_match_all_pairs_comparison(spark):
    rows = corpus()
    expected = [row[:3] for row in expected_groups(rows)]
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 10
    assert_rows(
        find_near_duplicate_groups(
            with_clashing_columns(create_documents_df(spark, rows))
        ),
        expected,
    )


def test_deduplication_keeps_one_row_per_group(spark_without_broadcasts):
    rows = corpus()
    docs_df = with_clashing_columns(create_documents_df(spark_without_broadcasts, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    min_id_by_root = {root: min_id for _, _, min_id, root in expected_groups(rows)}
    assert_rows(
        deduplicated_df.select("doc_id", "rank"),
        [(min_id, "rank") for min_id in min_id_by_root.values()],
    )


def test_empty_input(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("radius", [3, 4])
def test_overlapping_shards_preserve_connected_components(spark, radius):
    rng = random.Random(radius)
    points = {rng.getrandbits(64) for _ in range(1_200)}
    points |= {
        p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(2, 5)))
        for p in points
    }
    dense_cluster = {(0xABCDEF << 36) | (bits << 28) for bits in range(256)}
    points = sorted(map(signed, points | dense_cluster))
    fingerprints_df = materialize(
        create_df(spark, [(p,) for p in points], "fingerprint LONG")
    )
    edges = find_spanning_edges(fingerprints_df, radius, shard_size=128).collect()
    assert reference_components(points, edges) == reference_components(
        points, pairs_within_radius(points, radius)
    )


def test_task_local_trees_preserve_connected_components(spark):
    rng = random.Random(7)
    points = {rng.getrandbits(64) for _ in range(2_500)}
    points |= {p ^ sum(1 << b for b in rng.sample(range(64), 3)) for p in points}
    points = sorted(map(signed, points))
    fingerprints_df = materialize(
        create_df(spark, [(p,) for p in points], "fingerprint LONG")
    )
    edges = find_spanning_edges(fingerprints_df, 3).collect()
    assert reference_components(points, edges) == reference_components(
        points, pairs_within_radius(points, 3)
    )


def test_shard_size_is_bounded_for_skewed_fingerprints():
    rng = np.random.default_rng(0)
    cluster = np.arange(2**15, dtype=np.uint64) << np.uint64(25)
    points = np.concatenate([rng.integers(0, 2**64, 2**16, np.uint64), cluster])
    for tree in build_trees(np.sort(rng.choice(points, len(points) // 32)), 3, 64):
        keys = np.concatenate(
            [shard * 10**6 + tiles for shard, tiles, _ in tree.deal(points)]
        )
        assert np.unique(keys, return_counts=True)[1].max() < 3 * 32 * 64


def test_component_roots_of_long_path_and_star_graphs(spark, monkeypatch):
    monkeypatch.setattr("halfstar.llm.components.FEW_LINKS", 0)
    path = random.Random(2).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(500, 600)),
        (7_000, 7_000),
    ]
    expected = [
        *((v, 0) for v in range(1, 200)),
        *((v, 500) for v in [*range(501, 600), 900]),
    ]
    assert_rows(roots(create_df(spark, edges, "a LONG, b LONG")), expected)
