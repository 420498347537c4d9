"""Algorithms on the bipartite user-item graph, in which each rating is an edge."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.operators.joins import Lookup, semi_join, lookup, join_lookups, union_all
from halfstar.operators.profiles import add_mean_rating
from halfstar.session import run_concurrently
from halfstar.sources.scratch import materialize, materialize_partitions, release

CORE_DEGREE = 10

# Compact the pairs once the remaining users and items account for less than this fraction of them.
COMPACTION_THRESHOLD = 0.75


def compute_k_core(rows: DataFrame, min_degree: int = CORE_DEGREE) -> DataFrame:
    """Return the largest set of distinct pairs where every degree is at least ``min_degree``.

    Returns ``(user_id, item_id, user_n, item_n)``. Low-degree users and items are pruned until none
    remain. Each iteration subtracts the edges of the pruned vertices from the degrees. Once enough
    have been pruned, the pairs are compacted so that later iterations scan mostly the k-core.
    """
    pairs = materialize(rows.select("user_id", "item_id").distinct())
    degree_updates = _to_directed_edges(pairs)
    n_edges = 2 * pairs.count()
    stale = []
    while True:
        degrees = (
            degree_updates.groupBy("is_user", "id")
            .agg(F.sum("n").alias("n"), F.max("present").alias("present"))
            .filter("present")
            .withColumn("weak", (F.col("n") < min_degree).cast("int"))
        )
        retained, pruned = materialize_partitions(degrees, "weak", [0, 1])
        release(*stale)
        stale = [retained, pruned]
        if not pruned.inputFiles():
            return _get_induced_subgraph(pairs, retained)
        if (retained.agg(F.sum("n")).first()[0] or 0) < COMPACTION_THRESHOLD * n_edges:
            stale.append(pairs)
            pairs = materialize(
                _get_induced_subgraph(pairs, retained).select(*pairs.columns)
            )
            degree_updates = _to_directed_edges(pairs)
            n_edges = 2 * pairs.count()
        else:
            removed_edges = semi_join(
                _to_directed_edges(pairs), pruned.select("is_user", "id")
            )
            decrements = removed_edges.selectExpr(
                "NOT is_user AS is_user", "other AS id", "-1L AS n"
            )
            degree_updates = union_all([retained, decrements])


def _to_directed_edges(pairs: DataFrame) -> DataFrame:
    """Expand each pair into two directed edges, each adding 1 to the degree of its source."""
    stack_sql = "stack(2, true, user_id, item_id, false, item_id, user_id) AS (is_user, id, other)"
    return pairs.selectExpr(stack_sql, "1L AS n", "true AS present")


def _get_induced_subgraph(pairs: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return the pairs with both endpoints in ``vertices``, along with the endpoint degrees."""
    users = vertices.filter("is_user").selectExpr("id AS user_id", "n AS user_n")
    items = vertices.filter("NOT is_user").selectExpr("id AS item_id", "n AS item_n")
    return join_lookups(
        pairs, [Lookup(users, ["user_id"]), Lookup(items, ["item_id"])]
    ).dropna()


def components(rows: DataFrame) -> DataFrame:
    """Return ``(min_item_id, n_users, n_items, n_ratings, mean_rating)`` per connected component.

    Each user is first merged into their lowest item id, which leaves an item graph with at most
    one edge per rating. Edges are then contracted until none remain. Totals are aggregated as
    vertices merge, so the ratings never need to be labelled with a component id.
    """
    users = materialize(
        rows.groupBy("user_id").agg(
            F.min("item_id").alias("vertex"),
            F.count("*").alias("n"),
            F.sum("rating").alias("rating_sum"),
        )
    )
    items = rows.select("item_id").distinct()
    partial_totals = [
        users.selectExpr("vertex", "1L AS n_users", "n", "rating_sum"),
        items.selectExpr(
            "item_id AS vertex", "item_id AS min_item_id", "1L AS n_items"
        ),
    ]
    rows_with_vertex = lookup(rows, users.select("user_id", "vertex"), "user_id")
    vertices, edges = _materialize_graph(
        union_all(partial_totals), rows_with_vertex.select("vertex", "item_id")
    )

    for step in count():
        if edges.isEmpty():
            break
        # Low ids are hubs, so merging into them converges quickly. Random priorities on odd steps
        # shrink any graph by a constant factor, so even long chains take only a few more steps.
        priority = (
            F.xxhash64("neighbour", F.lit(step)) if step % 2 else F.col("neighbour")
        )
        merged = _merge_neighbours(vertices, edges, priority)
        release(vertices, edges)
        vertices, edges = merged
    return add_mean_rating(vertices).selectExpr(
        "min_item_id", "n_users", "n_items", "n AS n_ratings", "mean_rating"
    )


def _merge_neighbours(
    vertices: DataFrame, edges: DataFrame, priority: Column
) -> list[DataFrame]:
    """Relabel each vertex with the minimum by ``priority`` among itself and its neighbours."""
    neighbourhoods = edges.selectExpr(
        "stack(4, a, a, a, b, b, b, b, a) AS (vertex, neighbour)"
    )
    labels = neighbourhoods.groupBy("vertex").agg(
        F.min_by("neighbour", priority).alias("name")
    )
    labels = materialize(labels)
    relabelled = lookup(vertices, labels, "vertex").withColumn(
        "vertex", F.coalesce("name", "vertex")
    )
    lookups = [
        Lookup(labels.toDF(endpoint, f"new_{endpoint}"), [endpoint])
        for endpoint in "ab"
    ]
    graph = _materialize_graph(
        relabelled, join_lookups(edges, lookups).select("new_a", "new_b")
    )
    release(labels)
    return graph


def _materialize_graph(
    partial_totals: DataFrame, raw_edges: DataFrame
) -> list[DataFrame]:
    """Materialize per-vertex totals and the distinct edges ``a < b`` of a two-column edge list."""
    totals = [
        F.sum(name).alias(name) for name in ("n_users", "n_items", "n", "rating_sum")
    ]
    min_item_id = F.min("min_item_id").alias("min_item_id")
    vertices = partial_totals.groupBy("vertex").agg(min_item_id, *totals)
    edges = raw_edges.select(
        F.least(*raw_edges.columns).alias("a"),
        F.greatest(*raw_edges.columns).alias("b"),
    )
    return run_concurrently(
        raw_edges.sparkSession,
        lambda: materialize(vertices),
        lambda: materialize(edges.filter("a < b").distinct()),
    )
