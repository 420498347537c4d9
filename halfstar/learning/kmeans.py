"""K-means on sparse vectors with any number of dimensions.

Points and centroids are both stored as long-format DataFrames and joined on the dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.literals import double
from halfstar.operators.joins import Lookup, join_lookups
from halfstar.operators.partitioning import HotKeys
from halfstar.operators.ranking import get_top_k
from halfstar.sources.scratch import materialize, release

# Stop once an iteration's relative gain in explained sum of squares falls below this threshold.
CONVERGENCE_TOLERANCE = 0.005


def sparse_kmeans(entries: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Cluster a materialized ``(point, dimension, value)`` table and return ``(point, cluster)``.

    Each point must have one sentinel row with a null dimension, whose value is ignored. The initial
    centroids are ``k`` points sampled by hash. Clusters that become empty are not reinitialized.
    """
    (hot_keys,) = HotKeys.in_rows(entries, [["dimension"]])
    points = entries.filter("dimension IS NULL").select("point")
    seed_points = get_top_k(points, [F.xxhash64(F.lit(seed), "point")], k)
    clusters = seed_points.selectExpr("point", "position - 1 AS cluster")
    explained_ss = []
    stale = []
    while (
        len(explained_ss) < 3
        or explained_ss[-1] > (1 + CONVERGENCE_TOLERANCE) * explained_ss[-2]
    ):
        sums = materialize(_cluster_sums(entries.join(clusters, "point"), k))
        release(*stale)
        cluster_stats = _compute_cluster_stats(sums, k)
        if not cluster_stats:
            break
        explained_ss.append(
            sum(size * sq_norm for size, sq_norm in cluster_stats.values())
        )
        joined = join_lookups(entries, [Lookup(sums, ["dimension"], hot=hot_keys)])
        clusters = _assign_nearest_cluster(joined, cluster_stats)
        stale = [sums]
    return clusters


def _cluster_sums(assigned: DataFrame, k: int) -> DataFrame:
    """Compute each cluster's ``sum_<j>`` per dimension. The null dimension holds the point count."""
    value_sql = "if(dimension IS NULL, 1D, value)"
    sums = (
        F.expr(f"sum(if(cluster = {j}, {value_sql}, 0D)) AS sum_{j}") for j in range(k)
    )
    return assigned.groupBy("dimension").agg(*sums)


def _compute_cluster_stats(sums: DataFrame, k: int) -> dict[int, tuple[float, float]]:
    """Return the size and squared centroid norm of each non-empty cluster."""
    sizes = [f"sum(if(dimension IS NULL, sum_{j}, 0D))" for j in range(k)]
    squares = [f"sum(if(dimension IS NULL, 0D, sum_{j} * sum_{j}))" for j in range(k)]
    totals = sums.selectExpr(*sizes, *squares).first()
    return {
        j: (totals[j], totals[k + j] / totals[j] ** 2) for j in range(k) if totals[j]
    }


def _assign_nearest_cluster(
    joined: DataFrame, cluster_stats: dict[int, tuple[float, float]]
) -> DataFrame:
    """Assign each point to its nearest centroid.

    The distances omit the point's own norm, since it is the same for every centroid.
    """
    distances = ", ".join(
        f"struct({double(sq_norm)} - 2 * coalesce(sum(value * sum_{j}), 0D) / {double(size)}, {j})"
        for j, (size, sq_norm) in cluster_stats.items()
    )
    return joined.groupBy("point").agg(
        F.expr(f"array_min(array({distances})).col2 AS cluster")
    )
