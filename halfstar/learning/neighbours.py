"""Exact k-nearest-neighbour search by cosine similarity of latent factor vectors.

Items are partitioned into Voronoi cells around pivot items, and cells are split into blocks of
bounded size. An item's own block gives an upper bound on the distance to its k-th neighbour. The
item then probes only cells whose boundary is within that radius, so pruning loses no neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.joins import lookup
from halfstar.operators.partitioning import choose_num_partitions, prepare_for_join
from halfstar.operators.ranking import TOP_K, get_top_k_per_group
from halfstar.session import register_pickle_by_value, get_shuffle_partitions
from halfstar.sources.scratch import materialize

BLOCK_SIZE = 2_000

# Ranking matches requires a sort, so limit the number of items per task.
ITEMS_PER_TASK = 50_000

# Pivots are broadcast, so their number is capped. Larger cells are split into more blocks.
MAX_PIVOTS = 16_384

# Number of cell boundaries to check a block against per matrix multiplication.
BORDERS_AT_ONCE = 1_024

# Distances that differ by less than this are ties, which may be broken arbitrarily.
TIE_TOLERANCE = 1e-7

# Round unit vectors and similarities so that floating-point summation order can't break a tie.
SIMILARITY_DECIMALS = 10

PROBE_SCHEMA = "cell INT, part INT, guest_ids ARRAY<BIGINT>, guests ARRAY<DOUBLE>, floors ARRAY<DOUBLE>"
MATCH_SCHEMA = "item_id BIGINT, neighbour_id BIGINT, similarity DOUBLE"


def find_nearest_neighbours(
    items: DataFrame, k: int = TOP_K, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each item's ``k`` nearest neighbours as ``(item_id, rank, neighbour_id, similarity)``.

    Expects ``(item_id, taste)`` rows. Zero vectors are excluded because they can't be normalized.
    """
    register_pickle_by_value(__name__)
    spark = items.sparkSession
    unit_vectors = (
        items.withColumn(
            "norm", F.expr("sqrt(aggregate(taste, 0D, (total, x) -> total + x * x))")
        )
        .where("norm > 0")
        .selectExpr(
            "item_id",
            f"transform(taste, x -> round(x / norm, {SIMILARITY_DECIMALS})) AS unit",
        )
    )
    n_pivots = min(max(math.ceil(2 * unit_vectors.count() / block_size), 1), MAX_PIVOTS)
    pivot_rows = unit_vectors.orderBy(F.xxhash64("item_id")).take(n_pivots)
    pivots = spark.sparkContext.broadcast(
        np.unique([row.unit for row in pivot_rows], axis=0)
    )
    blocks, block_counts = _build_blocks(unit_vectors, pivots, block_size)

    def generate_probes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from (
                _plan_probes(block, pivots.value, block_counts, k)
                for block in batch.itertuples()
            )

    def search_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from (_search_block(probe, k) for probe in batch.itertuples())

    n_partitions = get_shuffle_partitions(spark)
    probes = blocks.repartition(n_partitions, "cell", "part").mapInPandas(
        generate_probes, PROBE_SCHEMA
    )
    probes_with_blocks = lookup(materialize(probes), blocks, "cell", "part")
    matches = probes_with_blocks.mapInPandas(search_blocks, MATCH_SCHEMA)
    matches = matches.repartition(
        choose_num_partitions(items, ITEMS_PER_TASK), "item_id"
    )
    nearest = get_top_k_per_group(
        matches, ["item_id"], [F.desc("similarity"), "neighbour_id"], k
    )
    return nearest.select("item_id", "rank", "neighbour_id", "similarity")


def _build_blocks(
    unit_vectors: DataFrame, pivots: Broadcast, block_size: int
) -> tuple[DataFrame, dict[int, int]]:
    """Return materialized blocks, one row per ``(cell, part)``, and the block count per cell."""

    @F.pandas_udf("int")
    def find_nearest_pivot(vectors: pd.Series) -> pd.Series:
        chunks = np.array_split(np.stack(vectors), math.ceil(len(vectors) / block_size))
        return pd.Series(
            np.concatenate([(c @ pivots.value.T).argmax(axis=1) for c in chunks])
        )

    assigned = materialize(unit_vectors.withColumn("cell", find_nearest_pivot("unit")))
    cells = prepare_for_join(
        assigned.groupBy("cell").agg(F.ceil(F.count("*") / block_size).alias("parts"))
    )
    blocks = materialize(
        lookup(assigned, cells, "cell")
        .groupBy("cell", F.expr("int(pmod(hash(item_id), parts)) AS part"))
        .agg(F.sort_array(F.collect_list(F.struct("item_id", "unit"))).alias("members"))
        .selectExpr(
            "cell", "part", "members.item_id AS ids", "flatten(members.unit) AS units"
        )
    )
    return blocks, dict(cells.collect())


def _plan_probes(
    block: tuple, pivots: np.ndarray, block_counts: dict[int, int], k: int
) -> pd.DataFrame:
    """Return one probe per target block, with the query items from ``block`` that must search it.

    ``floors`` holds a lower bound on each query item's similarity to its k-th nearest neighbour.
    """
    unit_vectors = block.units.reshape(len(block.ids), -1)
    lower_bounds = np.full(len(unit_vectors), -1.0)
    search_radii = np.full(len(unit_vectors), np.inf)
    if len(unit_vectors) > k:
        lower_bounds = np.partition(unit_vectors @ unit_vectors.T, -k - 1, axis=1)[
            :, -k - 1
        ]
        search_radii = np.sqrt(np.maximum(2 - 2 * lower_bounds, 0)) - TIE_TOLERANCE

    # The boundary between two cells is the hyperplane halfway between their pivots.
    normals = pivots[block.cell] - pivots
    normals /= np.maximum(np.linalg.norm(normals, axis=1, keepdims=True), TIE_TOLERANCE)
    source_key = block.cell, block.part
    probes = [(*source_key, block.ids, block.units, lower_bounds)]
    for cell, mask in _find_candidate_cells(unit_vectors, search_radii, normals):
        queries = block.ids[mask], unit_vectors[mask].ravel(), lower_bounds[mask]
        target_keys = ((cell, part) for part in range(block_counts.get(cell, 0)))
        probes += [(*key, *queries) for key in target_keys if key != source_key]
    return pd.DataFrame(
        probes, columns=["cell", "part", "guest_ids", "guests", "floors"]
    )


def _find_candidate_cells(
    unit_vectors: np.ndarray, search_radii: np.ndarray, normals: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each cell whose boundary is within any item's radius, with a mask of those items."""
    for offset in range(0, len(normals), BORDERS_AT_ONCE):
        within_radius = (
            normals[offset : offset + BORDERS_AT_ONCE] @ unit_vectors.T < search_radii
        )
        candidate_idx = np.flatnonzero(within_radius.any(axis=1))
        yield from zip((offset + candidate_idx).tolist(), within_radius[candidate_idx])


def _search_block(probe: tuple, k: int) -> pd.DataFrame:
    """Return each query's top ``k`` matches in the block that meet its similarity lower bound."""
    queries = probe.guests.reshape(len(probe.guest_ids), -1)
    similarities = np.round(
        queries @ probe.units.reshape(len(probe.ids), -1).T, SIMILARITY_DECIMALS
    )
    meets_bound = similarities >= probe.floors[:, None] - TIE_TOLERANCE
    query_idx, neighbour_idx = np.nonzero(
        meets_bound & (probe.guest_ids[:, None] != probe.ids)
    )
    scores = similarities[query_idx, neighbour_idx]
    order = np.lexsort((probe.ids[neighbour_idx], -scores, query_idx))
    top_k_idx = order[
        np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
    ]
    return pd.DataFrame(
        {
            "item_id": probe.guest_ids[query_idx[top_k_idx]],
            "neighbour_id": probe.ids[neighbour_idx[top_k_idx]],
            "similarity": np.clip(scores[top_k_idx], -1, 1),
        }
    )
