"""Product quantization with integer arithmetic, compressing vectors to one byte per subvector.

Each vector is split into equal-length subvectors, and each subvector is replaced by the index of
the nearest centroid in its codebook. The codebooks are trained on all vectors. A training iteration
shuffles only each task's partial sums per centroid, so vectors are never shuffled, regardless of
data skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import iter_utf8_bytes
from halfstar.llm.orchard import Codebook
from halfstar.operators.partitioning import ensure_parallelism
from halfstar.session import register_pickle_by_value
from halfstar.sources.scratch import materialize, release

register_pickle_by_value(__name__)

NUM_SUBVECTORS = 8
CODEBOOK_SIZE = 16
TRAINING_ITERATIONS = 6

MAX_CODEBOOK_SIZE = 256
MAX_LONG = 2**63 - 1


@dataclass(frozen=True)
class Quantizer:
    """A product quantizer, with codebooks indexed as ``entries[subvector, centroid, dim]``."""

    entries: np.ndarray

    def assign(self, subvectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest-centroid ``codes[subvector, vector]`` and each vector's squared error.

        The input is indexed as ``subvectors[subvector, vector, dim]``. Falls back to Python
        integers when a squared distance could overflow int64.
        """
        diff_bound = 2 * (_max_abs(subvectors) + _max_abs(self.entries))
        dtype = (
            np.int64 if self.entries[:, 0].size * diff_bound**2 <= MAX_LONG else object
        )
        codebooks = (Codebook.of(centroids.astype(dtype)) for centroids in self.entries)
        matches = [
            codebook.nearest(points.astype(dtype))
            for codebook, points in zip(codebooks, subvectors)
        ]
        return np.stack([match.index for match in matches]), sum(
            match.distance for match in matches
        )

    def cut(self, vectors: pa.Array) -> np.ndarray:
        """Split integer vectors into an array indexed as ``[subvector, vector, dim]``."""
        num_subvectors, _, subvector_dim = self.entries.shape
        return _split_subvectors(vectors, num_subvectors, subvector_dim)


def train_quantizer(
    vectors: DataFrame,
    num_subvectors: int = NUM_SUBVECTORS,
    codebook_size: int = CODEBOOK_SIZE,
    iterations: int = TRAINING_ITERATIONS,
) -> Quantizer:
    """Train a quantizer with k-means on all ``(vec_id, vector)`` rows of integer vectors.

    Centroids are initialized from the vectors with the lowest ids, with null ids last and ties
    broken by the lower vector. Each iteration sets a centroid to the floored mean of its assigned
    subvectors and leaves unused centroids unchanged. With fewer than ``codebook_size`` vectors,
    including none, each codebook has only one centroid per vector.

    Null vectors and vectors containing nulls are skipped, duplicate rows are counted, and other
    columns are ignored. Vectors are zero-padded to the maximum length, rounded up to a multiple of
    ``num_subvectors``.
    """
    if num_subvectors < 1 or not 1 <= codebook_size <= MAX_CODEBOOK_SIZE:
        raise ValueError(
            f"a quantizer needs a part, and from 1 to {MAX_CODEBOOK_SIZE} entries"
        )
    valid_vectors = materialize(_filter_valid_vectors(vectors))
    max_dim = valid_vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    seed_rows = valid_vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").take(
        codebook_size
    )
    seeds = pa.array([row.vector for row in seed_rows], pa.list_(pa.int64()))
    quantizer = Quantizer(
        _split_subvectors(seeds, num_subvectors, math.ceil(max_dim / num_subvectors))
    )
    for _ in range(iterations if seed_rows else 0):
        quantizer = _update_centroids(quantizer, valid_vectors.select("vector"))
    release(valid_vectors)
    return quantizer


def encode_vectors(
    vectors: DataFrame, quantizer: Quantizer, keep: Sequence[str] = ()
) -> DataFrame:
    """Encode vectors as ``(vec_id, *keep, code, error)``.

    ``code`` has one byte per subvector, with ties resolved to the lowest centroid index. ``error``
    is the squared reconstruction error, or null if it overflows int64. Rows are encoded
    independently, so ids may be null or duplicated, and empty input gives empty output. Rows whose
    vector is null or contains a null are dropped, as are other columns. Vectors must not be longer
    than those the quantizer was trained on.
    """

    def encode(batch: pa.Array) -> pa.Array:
        codes, errors = quantizer.assign(quantizer.cut(batch))
        packed = pa.array(
            [code.tobytes() for code in codes.T.astype(np.uint8)], pa.binary()
        )
        clipped_errors = np.minimum(errors, MAX_LONG).astype(np.int64)
        columns = packed, pa.array(clipped_errors, mask=errors > MAX_LONG)
        return pa.StructArray.from_arrays(columns, names=["code", "error"])

    encoded = F.arrow_udf(encode, "code BINARY, error LONG")("vector")
    return _filter_valid_vectors(vectors, keep).select(
        "vec_id", *keep, F.inline(F.array(encoded))
    )


def decode_vectors(codes: DataFrame, quantizer: Quantizer) -> DataFrame:
    """Decode each ``(vec_id, code)`` row to ``(vec_id, vector)``. Null codes give null vectors."""
    subvector_indices = np.arange(len(quantizer.entries))

    def decode(packed: pa.Array) -> pa.Array:
        vectors = (
            quantizer.entries[subvector_indices, list(code)].ravel() if code else None
            for code in iter_utf8_bytes(packed)
        )
        return pa.array(vectors, pa.list_(pa.int64()))

    return codes.select(
        "vec_id", F.arrow_udf(decode, "array<long>")("code").alias("vector")
    )


def _filter_valid_vectors(vectors: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    cast_columns = F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    typed_vectors = ensure_parallelism(vectors).select(*cast_columns, *keep)
    return typed_vectors.filter("forall(vector, x -> x IS NOT NULL)")


def _update_centroids(quantizer: Quantizer, vectors: DataFrame) -> Quantizer:
    """Run one k-means iteration, collecting at most one row per centroid component."""
    shape = quantizer.entries.shape

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, object)
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            subvectors = quantizer.cut(batch["vector"])
            assignments = (
                np.arange(len(subvectors))[:, None],
                quantizer.assign(subvectors)[0],
            )
            dtype = (
                np.int64 if len(batch) * _max_abs(subvectors) <= MAX_LONG else object
            )
            np.add.at(
                batch_sums := np.zeros(shape, dtype),
                assignments,
                subvectors.astype(dtype),
            )
            np.add.at(counts, assignments, 1)
            sums += batch_sums.astype(object)
        used_cells = np.flatnonzero(counts)
        totals = pa.array(sums.flat[used_cells].tolist(), pa.decimal128(38))
        yield pa.record_batch(
            {"cell": used_cells, "total": totals, "n": counts.flat[used_cells]}
        )

    partial_sums = vectors.mapInArrow(
        aggregate_partition, "cell LONG, total DECIMAL(38), n LONG"
    )
    centroids = quantizer.entries.copy()
    for cell, total, n in partial_sums.groupBy("cell").sum("total", "n").collect():
        centroids.flat[cell] = int(total) // n
    return Quantizer(centroids)


def _split_subvectors(
    vectors: pa.Array, num_subvectors: int, subvector_dim: int
) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), num_subvectors * subvector_dim), np.int64)
    if lengths.max(initial=0) > matrix.shape[1]:
        raise ValueError(
            f"the quantizer takes vectors of up to {matrix.shape[1]} components"
        )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix.reshape(len(vectors), num_subvectors, subvector_dim).transpose(
        1, 0, 2
    )


def _max_abs(values: np.ndarray) -> int:
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))
