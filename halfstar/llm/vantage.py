"""Connect 64-bit fingerprints within a Hamming radius using vantage-point trees.

Each node partitions its fingerprints by distance to a vantage point. By the triangle inequality,
two fingerprints within ``r`` bits differ by at most ``r`` in that distance. If the inner and outer
branches overlap by ``r``, every close pair therefore shares a branch, and no cross-branch
comparisons are needed. The top levels of a tree assign fingerprints to overlapping shards, and each
task builds the rest of the tree for its shard.

The overlap duplicates work, and this compounds with depth. A close pair is within ``r // 2`` in at
least one half of its bits, so two trees are built, one per half. For a radius of 3, this reduces
the complexity from about ``n ** 1.6`` to ``n ** 1.25`` without missing any pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.session import register_pickle_by_value

register_pickle_by_value(__name__)

UINT64_MASK = 2**64 - 1
HALF_MASKS = (2**32 - 1, 2**64 - 2**32)

SHARD_SIZE = 16_384

# The top levels of the trees are fitted on a sample. This affects shard balance, never the result.
MAX_SAMPLE_SIZE = 500_000
SAMPLE_PER_SHARD = 64

LEAF_SIZE = 256
NUM_VANTAGE_CANDIDATES = 4

# A split is worthwhile only if its branches together hold less than this fraction of the node's pairs.
MAX_PAIR_FRACTION = 0.95

COMPARISON_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class Split:
    """A vantage point, the bit mask for computing distances, and the bounds of the two branches."""

    vantage: np.uint64
    mask: np.uint64
    outer_from: int
    inner_to: int

    def branches(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distance = np.bitwise_count((points ^ self.vantage) & self.mask)
        return points[distance <= self.inner_to], points[distance >= self.outer_from]


@dataclass(frozen=True)
class Shard:
    """A leaf of the top-level tree. Clusters too dense to split are compared in pairs of blocks."""

    number: int
    blocks: int

    def deal(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(shard, tile of each point, points)`` once per block. A tile is a pair of blocks."""
        hashes = (points * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
        block_ids = hashes.astype(np.int64) % self.blocks
        for other_block in range(self.blocks):
            yield self.number, np.minimum(
                block_ids, other_block
            ) * self.blocks + np.maximum(block_ids, other_block), points


@dataclass(frozen=True)
class Node:
    """An internal node of the top-level tree."""

    split: Split
    children: tuple[Node | Shard, ...]

    def deal(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for child, branch in zip(self.children, self.split.branches(points)):
            if len(branch):
                yield from child.deal(branch)


def find_spanning_edges(
    points: DataFrame, radius: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within ``radius`` bits.

    ``points`` is a materialized table of distinct ``fingerprint`` values. Each task emits at most one
    edge per fingerprint, so a large cluster of near-duplicates doesn't expand into all of its pairs.
    """
    trees = _fit_trees(points, radius, shard_size)

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree in trees:
                shards, tiles, fingerprints = zip(
                    *tree.deal(_to_uint64(batch["fingerprint"]))
                )
                columns = {
                    "shard": np.repeat(shards, [len(tile) for tile in tiles]),
                    "tile": np.concatenate(tiles),
                    "fingerprint": np.concatenate(fingerprints).view(np.int64),
                }
                yield pa.record_batch(columns)

    def find_shard_edges(key: tuple, shard: pa.Table) -> pa.Table:
        fingerprints = np.sort(_to_uint64(shard["fingerprint"]))
        roots = fingerprints[
            _label_components(
                fingerprints, HALF_MASKS[key[0].as_py() % len(HALF_MASKS)], radius
            )
        ]
        endpoints = [
            endpoint[roots != fingerprints].view(np.int64)
            for endpoint in (fingerprints, roots)
        ]
        return pa.table(endpoints, names=["a", "b"])

    sharded = points.select("fingerprint").mapInArrow(
        assign_shards, "shard LONG, tile LONG, fingerprint LONG"
    )
    return sharded.groupBy("shard", "tile").applyInArrow(
        find_shard_edges, "a LONG, b LONG"
    )


def build_trees(sample: np.ndarray, radius: int, capacity: int) -> list[Node | Shard]:
    """Build both top-level trees, splitting nodes with more than ``capacity`` sampled points."""

    def build_subtree(
        points: np.ndarray, half_mask: int, shard_ids: Iterator[int]
    ) -> Node | Shard:
        if len(points) <= capacity:
            return Shard(next(shard_ids), 1)
        split = _find_best_split(points, half_mask, radius)
        if split is None:
            return Shard(next(shard_ids), math.ceil(2 * len(points) / capacity))
        return Node(
            split,
            tuple(
                build_subtree(branch, half_mask, shard_ids)
                for branch in split.branches(points)
            ),
        )

    return [
        build_subtree(sample, half_mask, count(i, len(HALF_MASKS)))
        for i, half_mask in enumerate(HALF_MASKS)
    ]


def _fit_trees(points: DataFrame, radius: int, shard_size: int) -> list[Node | Shard]:
    sample_modulus = max(
        shard_size // SAMPLE_PER_SHARD, math.ceil(points.count() / MAX_SAMPLE_SIZE), 2
    )
    sample_df = points.filter(
        F.pmod(F.xxhash64("fingerprint"), F.lit(sample_modulus)) == 0
    )
    sampled_points = _to_uint64(
        sample_df.select("fingerprint").toArrow()["fingerprint"]
    )
    return build_trees(np.sort(sampled_points), radius, SAMPLE_PER_SHARD)


def _find_best_split(points: np.ndarray, half_mask: int, radius: int) -> Split | None:
    """Pick the candidate split leaving the fewest pairs. Try all bits if ``half_mask`` yields none."""
    candidates = points[:: math.ceil(len(points) / NUM_VANTAGE_CANDIDATES)]
    for mask, overlap in (
        (np.uint64(half_mask), radius // len(HALF_MASKS)),
        (np.uint64(UINT64_MASK), radius),
    ):
        best_split = None
        best_fraction = MAX_PAIR_FRACTION
        for vantage in candidates:
            distance = np.bitwise_count((points ^ vantage) & mask)
            distance_cdf = np.bincount(distance, minlength=65 + overlap).cumsum() / len(
                points
            )
            pair_fractions = distance_cdf[overlap:] ** 2 + (1 - distance_cdf[:65]) ** 2
            cutoff = int(pair_fractions.argmin())
            if pair_fractions[cutoff] < best_fraction:
                best_split = Split(vantage, mask, cutoff + 1, cutoff + overlap)
                best_fraction = pair_fractions[cutoff]
        if best_split is not None:
            return best_split
    return None


def _iter_leaves(
    points: np.ndarray, half_mask: int, radius: int
) -> Iterator[np.ndarray]:
    stack = [points]
    while stack:
        node = stack.pop()
        split = (
            _find_best_split(node, half_mask, radius) if len(node) > LEAF_SIZE else None
        )
        if split is None:
            yield node
        else:
            stack += split.branches(node)


def _label_components(points: np.ndarray, half_mask: int, radius: int) -> np.ndarray:
    """Label each of the sorted ``points`` with the lowest index in its component under this tree."""
    parent = np.arange(len(points))
    for leaf in _iter_leaves(points, half_mask, radius):
        indices = np.searchsorted(points, leaf)
        step = max(COMPARISON_BATCH_SIZE // len(leaf), 1)
        for start in range(0, len(leaf), step):
            a, b = np.nonzero(
                np.bitwise_count(leaf[start : start + step, None] ^ leaf[start:])
                <= radius
            )
            _union(parent, indices[start + a[a < b]], indices[start + b[a < b]])
    return _find(parent, np.arange(len(points)))


def _union(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while len(a):
        a, b = _find(parent, a), _find(parent, b)
        a, b = np.maximum(a, b)[a != b], np.minimum(a, b)[a != b]
        np.minimum.at(parent, a, b)


def _find(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while not np.array_equal(ancestors := parent[parent[nodes]], parent[nodes]):
        parent[nodes] = ancestors
    return ancestors


def _to_uint64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)
