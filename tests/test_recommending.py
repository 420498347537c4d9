import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import settings

from halfstar.learning import neighbours
from halfstar.learning.neighbours import find_nearest_neighbours
from halfstar.learning.segments import recommend_top_k
from halfstar.operators.recommending import get_top_unrated
from tests.support import assert_rows, create_df


@pytest.mark.parametrize("k", [10, 130])
def test_top_unrated_falls_back_to_lower_ranked_items(spark, k):
    rated_by_user = {
        1: [],
        2: [0, 0, 2, 63],
        3: range(54),
        4: range(55),
        5: [item for item in range(150) if item not in (63, 64, 127)],
        6: range(3, 200),
        7: range(200),
    }
    rankings = {
        "ties": list(range(200)),
        "reversed": list(range(199, -1, -1)),
        "short": [5, 4],
    }
    candidates = [
        (name, item, 0.0 if name == "ties" else -float(position))
        for name, items in rankings.items()
        for position, item in enumerate(items)
    ]
    recommendations_df = get_top_unrated(
        create_df(
            spark,
            [(u, name) for u in rated_by_user for name in rankings],
            "user_id BIGINT, list STRING",
        ),
        create_df(spark, candidates, "list STRING, item_id BIGINT, score DOUBLE"),
        create_df(
            spark,
            [
                (user, item, 3.0, 0)
                for user, items in rated_by_user.items()
                for item in items
            ],
        ),
        k,
    )
    expected = [
        (user, name, rank, item)
        for user in rated_by_user
        for name, items in rankings.items()
        for rank, item in enumerate(
            [i for i in items if i not in rated_by_user[user]][:k], start=1
        )
    ]
    assert_rows(recommendations_df.drop("score"), expected)


def build_tile(rows, on_left, on_right):
    tile = pd.DataFrame(rows, columns=["user_id", "item_id", "rating", "ts"])
    return tile.assign(
        on_left=tile.item_id.map(on_left), on_right=tile.item_id.map(on_right)
    )


def test_recommendations_consider_every_genre_rated_by_user(spark):
    genres = {1: "A", 2: "A", 3: "A", 4: "B", 5: "B", 6: "C", 7: "C", 8: "D"}
    rows = (
        [(0, item, 5.0, 0) for item in range(1, 7)]
        + [(1, 7, 5.0, 0)]
        + [(2, 8, 5.0, 0)] * 2
    )
    rows += [(user, 1, 5.0, 0) for user in range(3, 40)]
    movies_df = create_df(
        spark, [(item, None, genre) for item, genre in genres.items()], "movies"
    )
    recommendations_df = recommend_top_k(create_df(spark, rows), movies_df).where(
        "user_id = 0"
    )
    assert_rows(recommendations_df.select("rank", "item_id"), [(1, 7), (2, 8)])


@pytest.mark.parametrize("borders_at_once", [5, neighbours.BORDERS_AT_ONCE])
def test_nearest_neighbours_match_brute_force_search(
    spark, monkeypatch, borders_at_once
):
    monkeypatch.setattr(neighbours, "BORDERS_AT_ONCE", borders_at_once)
    rng = np.random.default_rng(4)
    vectors = np.vstack([rng.normal(size=(300, 3)), np.outer(range(1, 151), [1, 2, 3])])
    rows = [*enumerate(vectors.tolist()), (-1, [0.0, 0.0, 0.0])]
    items_df = create_df(spark, rows, "item_id BIGINT, taste ARRAY<DOUBLE>")
    actual = (
        find_nearest_neighbours(items_df, k=4, block_size=40)
        .orderBy("item_id", "rank")
        .toPandas()
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -2)
    top_similarities = -np.sort(-similarities, axis=1)[:, :4]
    assert not actual.duplicated(["item_id", "neighbour_id"]).any()
    np.testing.assert_allclose(actual.similarity, top_similarities.ravel(), atol=1e-6)
    np.testing.assert_allclose(
        actual.similarity, similarities[actual.item_id, actual.neighbour_id]
    )
