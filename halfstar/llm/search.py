"""Exact top-k search by inner product, with branch and bound over a columnar layout.

Queries are broadcast in batches of bounded size. Each task converts its candidates to columnar
blocks and accumulates scores a few dimensions at a time. The contribution of the remaining
dimensions is bounded by the product of the two residual norms (Cauchy-Schwarz), so candidates that
can no longer reach the k-th best score are pruned before later dimensions are read. That threshold
carries over from block to block.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import slice_batches
from halfstar.llm.query_batches import query_batches
from halfstar.operators.joins import union_all
from halfstar.operators.partitioning import ensure_parallelism
from halfstar.operators.ranking import get_top_k_per_group
from halfstar.session import register_pickle_by_value
from halfstar.sources.scratch import freeing_shuffles, materialize
from halfstar.sources.tables import create_summary_df

register_pickle_by_value(__name__)

QUERY_BATCH_BYTES = 32 * 1024 * 1024
COMPONENTS_PER_BLOCK = 1024 * 1024
DIMENSIONS_PER_STEP = 16

# Until a query has k matches, the top candidates after the first step are fully scored to
# initialize the pruning threshold.
PROBES_PER_MATCH = 16

# Widen bounds by this fraction of a pair's maximum possible score to allow for rounding error.
BOUND_TOLERANCE = 1e-9

LOWEST_SCORE, HIGHEST_SCORE = -(2**63), 2**63 - 1


def quantize(vector: Column, scale: float) -> Column:
    """Quantize each component to ``floor(scale * x)``. Null and non-finite values become null."""
    return F.transform(
        vector.cast("array<double>"),
        lambda x: F.when(F.abs(x) < math.inf, F.floor(x * scale)),
    )


def find_top_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    batch_bytes: int = QUERY_BATCH_BYTES,
    components_per_block: int = COMPONENTS_PER_BLOCK,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``(query_id, rank, vec_id, score)``.

    Both inputs are ``(vec_id, vector)`` with integer components; other columns are ignored. A query
    never matches its own id, and ties go to the lower id. If there are fewer than ``k`` candidates,
    all are returned, so empty input gives an empty result. Rows with a null id, vector or component
    are skipped. Short vectors are zero-padded. Candidates are not deduplicated; queries are
    deduplicated by id, keeping the lexicographically smallest vector.

    Vectors may have any norm. The job fails only if a score in the result overflows 64 bits.
    """
    spark = queries.sparkSession
    valid_candidates = _filter_valid_vectors(ensure_parallelism(candidates))
    unique_queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    results = [
        create_summary_df(spark, [], "query_id LONG, rank INT, vec_id LONG, score LONG")
    ]
    for batch in query_batches(
        unique_queries, 8 * (F.size("vector") + 2 * k), batch_bytes
    ):
        broadcast_queries = spark.sparkContext.broadcast(batch)
        with freeing_shuffles(spark):
            results.append(
                _match_batch(
                    broadcast_queries, valid_candidates, k, components_per_block
                )
            )
        broadcast_queries.destroy()
    return union_all(results)


@dataclass(frozen=True)
class ColumnarVectors:
    """Vectors stored as ``values[step, dimension, vector]``.

    ``mass`` holds each vector's residual norm from each step onwards. Bounds are computed in double
    precision; ``whole`` holds the integer vectors used to score unpruned candidates exactly.
    """

    ids: np.ndarray
    whole: np.ndarray
    values: np.ndarray
    mass: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> ColumnarVectors:
        values = np.ascontiguousarray(vectors.T, float).reshape(
            -1, DIMENSIONS_PER_STEP, len(ids)
        )
        squared_norms = np.square(values).sum(axis=1)
        suffix_sums = np.vstack(
            [np.cumsum(squared_norms[::-1], axis=0)[::-1], np.zeros(len(ids))]
        )
        return cls(ids, vectors, values, np.sqrt(suffix_sums))

    def survivors(
        self,
        queries: ColumnarVectors,
        query_index: int,
        k: int,
        threshold: float = -math.inf,
    ) -> np.ndarray:
        """Return indices of vectors that may reach both ``threshold`` and the query's top ``k``."""
        query = queries.values[:, :, query_index]
        query_norms = queries.mass[:, query_index]
        tolerance = BOUND_TOLERANCE * query_norms[0] * self.mass[0]
        active = np.flatnonzero(self.ids != queries.ids[query_index])
        scores = (query[0] @ self.values[0])[active]
        if threshold == -math.inf and len(active) > k:
            n_probes = min(PROBES_PER_MATCH * k, len(active))
            probe_indices = active[np.argpartition(scores, -n_probes)[-n_probes:]]
            threshold = np.sort(
                np.tensordot(query, self.values[:, :, probe_indices])
                - tolerance[probe_indices]
            )[-k]
        for step in range(1, len(query) + 1):
            keep_mask = (
                scores + query_norms[step] * self.mass[step, active] + tolerance[active]
                >= threshold
            )
            active = active[keep_mask]
            scores = scores[keep_mask]
            if step < len(query):
                scores += query[step] @ self.values[step].take(active, axis=1)
        return active

    def best(
        self, queries: ColumnarVectors, query_index: int, k: int, threshold: float
    ) -> list[tuple[int, int]]:
        """Return ``(-score, id)`` for the top ``k`` :meth:`survivors`, by exact integer score."""
        active = self.survivors(queries, query_index, k, threshold)
        score_bound = queries.mass[0, query_index] * self.mass[0, active].max(initial=0)
        dtype = np.int64 if score_bound < HIGHEST_SCORE / 2 else object
        neg_scores = -(
            self.whole[active].astype(dtype) @ queries.whole[query_index].astype(dtype)
        )
        top_indices = np.lexsort((self.ids[active], neg_scores))[:k]
        return list(
            zip(
                neg_scores[top_indices].tolist(), self.ids[active[top_indices]].tolist()
            )
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.selectExpr("CAST(vec_id AS LONG)", "CAST(vector AS ARRAY<LONG>)")
    return typed.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _match_batch(
    queries: Broadcast[pa.Table], candidates: DataFrame, k: int, block_size: int
) -> DataFrame:
    partition_matches = candidates.mapInArrow(
        lambda batches: _search_partition(
            queries.value, slice_batches(batches, "vector", block_size), k
        ),
        "query_id LONG, vec_id LONG, score LONG, fits BOOLEAN",
    )
    overflow_error = F.raise_error("a score exceeds 64 bits")
    score = F.when(F.col("fits"), F.col("score")).otherwise(overflow_error)
    top_matches = get_top_k_per_group(
        partition_matches, ["query_id"], [F.desc("score"), "vec_id"], k
    )
    return materialize(
        top_matches.select("query_id", "rank", "vec_id", score.alias("score"))
    )


def _search_partition(
    queries: pa.Table, blocks: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` matches across all blocks of one partition."""
    top_k_by_query: list[list[tuple[int, int]]] = [[] for _ in range(len(queries))]
    for block in blocks:
        query_vectors, candidates = _to_columnar(queries, block)
        for i, top_k in enumerate(top_k_by_query):
            threshold = -float(top_k[-1][0]) if len(top_k) == k else -math.inf
            top_k_by_query[i] = sorted(
                top_k + candidates.best(query_vectors, i, k, threshold)
            )[:k]
    matches = zip(queries["vec_id"].to_pylist(), top_k_by_query)
    if rows := [
        (query_id, vec_id, -neg_score)
        for query_id, top_k in matches
        for neg_score, vec_id in top_k
    ]:
        query_ids, vec_ids, scores = zip(*rows)
        clamped = [min(max(score, LOWEST_SCORE), HIGHEST_SCORE) for score in scores]
        fits_int64 = [LOWEST_SCORE <= score <= HIGHEST_SCORE for score in scores]
        columns = {
            "query_id": query_ids,
            "vec_id": vec_ids,
            "score": clamped,
            "fits": fits_int64,
        }
        yield pa.record_batch(columns)


def _to_columnar(*tables: pa.Table | pa.RecordBatch) -> list[ColumnarVectors]:
    """Convert the tables to a common columnar layout, with the highest-weight dimensions first."""
    lengths_by_table = [
        pc.list_value_length(table["vector"]).to_numpy() for table in tables
    ]
    max_length = max(1, *(lengths.max() for lengths in lengths_by_table))
    width = math.ceil(max_length / DIMENSIONS_PER_STEP) * DIMENSIONS_PER_STEP
    matrices, weights = [], np.ones(width)
    for table, lengths in zip(tables, lengths_by_table):
        matrix = np.zeros((len(table), width), np.int64)
        matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(
            table["vector"]
        ).to_numpy()
        weights *= np.square(matrix, dtype=np.float64).sum(axis=0)
        matrices.append(matrix)
    dimension_order = np.argsort(-weights)
    return [
        ColumnarVectors.of(table["vec_id"].to_numpy(), matrix[:, dimension_order])
        for table, matrix in zip(tables, matrices)
    ]
