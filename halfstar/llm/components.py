"""Distributed connected components for graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.joins import Lookup, join_lookups
from halfstar.sources.scratch import materialize, release

# Up to this many edges, an iteration runs as one task and writes one file, not one per partition.
FEW_LINKS = 20_000


def roots(input_edges: DataFrame) -> DataFrame:
    """Return ``(vertex, root)`` for each non-root vertex of a two-column edge list.

    The root is the minimum vertex of the connected component. In each iteration, every vertex takes
    its minimum neighbour as its parent. The edge to the parent is redirected to the grandparent
    (pointer jumping), and every other edge to the parents of its endpoints. The edge count never
    grows, and path lengths halve until every component is a star graph.
    """
    edges = _materialize_edges(
        input_edges.toDF("a", "b").withColumn("moved", F.lit(True))
    )
    while True:
        n_edges, n_moved = edges.selectExpr("count(*)", "count_if(moved)").first()
        if not n_moved:
            return edges.selectExpr("high AS vertex", "low AS root")
        current_edges = edges.coalesce(1) if n_edges <= FEW_LINKS else edges
        parents = materialize(
            current_edges.groupBy("high").agg(F.min("low").alias("parent"))
        )
        parent_lookups = [
            Lookup(parents.toDF(endpoint, f"above_{endpoint}"), [endpoint])
            for endpoint in ("high", "low")
        ]
        next_edges = join_lookups(current_edges, parent_lookups).selectExpr(
            "IF(low = above_high, high, above_high) AS a",
            "coalesce(above_low, low) AS b",
            "low != above_high OR above_low IS NOT NULL AS moved",
        )
        previous_edges = edges
        edges = _materialize_edges(next_edges)
        release(previous_edges, parents)


def _materialize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    return materialize(
        edges.filter("a != b").groupBy(*endpoints).agg(F.max("moved").alias("moved"))
    )
