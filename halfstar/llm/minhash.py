"""Compact document fingerprints using one-permutation MinHash.

Each shingle is hashed once. The hash selects a bin, and each bin keeps its minimum hash. An empty
bin follows its own probe sequence and copies the value of the first non-empty bin (optimal
densification). The probability that two texts match in a bin then equals their Jaccard similarity.
Only a few low bits of each bin are stored, and the estimate corrects for random collisions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import iter_utf8_bytes
from halfstar.operators.partitioning import ensure_parallelism
from halfstar.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Capped because the probe order is stored as a bins x bins matrix.
MAX_BINS = 1_024

# SplitMix64 generator constants.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class MinHash:
    """A MinHash configuration. Defaults give 128-byte fingerprints with ~0.03 similarity error."""

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 1 <= self.bits <= 8:
            raise ValueError("a shingle needs a word, and a bin from 1 to 8 bits")
        if self.bins % 8 or not 0 < self.bins <= MAX_BINS:
            raise ValueError(
                f"the number of bins must be a multiple of 8, up to {MAX_BINS}"
            )

    def fingerprint(self, text: Column) -> Column:
        """Compute the packed fingerprint of each full text, treating null as an empty string."""

        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            return pa.array(map(self.of_text, iter_utf8_bytes(texts)), pa.binary())

        return F.arrow_udf(compute_fingerprints, "binary")(text.cast("string"))

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints; null if either is null."""

        def compare(left_values: pa.Array, right_values: pa.Array) -> pa.Array:
            both_valid = pc.and_(left_values.is_valid(), right_values.is_valid())
            estimates = self.estimate(
                *(
                    b"".join(iter_utf8_bytes(s.filter(both_valid)))
                    for s in (left_values, right_values)
                )
            )
            return pc.replace_with_mask(
                pa.nulls(len(both_valid), "double"), both_valid, pa.array(estimates)
            )

        return F.arrow_udf(compare, "double")(left, right)

    def of_text(self, text: bytes) -> bytes:
        """Return the fingerprint of a UTF-8 text, or all zeros if it has no words.

        Each value is mixed with its bin index. Otherwise, all bins copied from the same hash would
        collide together, and two different short texts could match in every bin.
        """
        hashes = self.shingle_hashes(text)
        signature = np.zeros(self.bins, np.uint8)
        if len(hashes):
            min_hashes = np.full(self.bins, np.iinfo(np.uint64).max)
            bin_indices = (hashes % self.bins).astype(np.intp)
            np.minimum.at(min_hashes, bin_indices, hashes)
            filled_bins = np.flatnonzero(np.bincount(bin_indices))
            source_bins = filled_bins[self.first_probes[:, filled_bins].argmin(axis=1)]
            signature = mix64(
                min_hashes[source_bins] + np.arange(self.bins, dtype=np.uint64)
            ).astype(np.uint8)
        return np.packbits(
            np.unpackbits(signature).reshape(-1, 8)[:, -self.bits :]
        ).tobytes()

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """Hash each word shingle. A non-blank text shorter than a shingle counts as one shingle.

        Words are split on ASCII whitespace, and A-Z are lowercased.
        """
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = max(min(self.shingle_words, len(word_hashes)), 1)
        hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
        for offset in range(width):
            hashes = hashes * _STEP + word_hashes[offset : offset + len(hashes)]
        return mix64(hashes)

    def estimate(self, left: bytes, right: bytes) -> np.ndarray:
        """Estimate the similarity of corresponding fingerprints in two equal-length buffers."""
        differences = np.frombuffer(left, np.uint8) ^ np.frombuffer(right, np.uint8)
        mismatches = (
            np.unpackbits(differences).reshape(-1, self.bins, self.bits).any(axis=2)
        )
        return np.maximum(1 - mismatches.mean(axis=1) / (1 - 0.5**self.bits), 0)

    @cached_property
    def first_probes(self) -> np.ndarray:
        """Entry ``[i, j]`` is the attempt on which bin i first probes bin j; the diagonal is 0."""
        bin_ids = np.arange(self.bins, dtype=np.uint64)
        unprobed = np.iinfo(np.int32).max
        first_attempt = np.full((self.bins, self.bins), unprobed, np.int32)
        first_attempt[bin_ids, bin_ids], attempt, remaining_pairs = (
            0,
            0,
            self.bins * (self.bins - 1),
        )
        while remaining_pairs:
            attempt += 1
            probed = mix64(bin_ids + np.uint64(attempt * self.bins)) % self.bins
            is_new = first_attempt[bin_ids, probed] == unprobed
            first_attempt[bin_ids[is_new], probed[is_new]] = attempt
            remaining_pairs -= is_new.sum()
        return first_attempt


def fingerprint_documents(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``(doc_id, text, fingerprint)`` for each ``(doc_id, text)`` row, without a shuffle.

    Texts are never truncated, and identical texts get identical fingerprints. Null, empty and
    blank texts get the all-zero fingerprint. Rows are processed independently, so ids may be null
    or duplicated. Other columns are ignored, and empty input produces empty output.
    """
    fingerprint = minhash.fingerprint(F.col("text")).alias("fingerprint")
    return ensure_parallelism(docs).select("doc_id", "text", fingerprint)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64 to uint64 values, so that every output bit depends on all input bits."""
    values = values + _STEP
    values = (values ^ values >> 30) * _MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MULTIPLIERS[1]
    return values ^ values >> 31
