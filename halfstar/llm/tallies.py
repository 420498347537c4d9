"""Aggregate counts by key across a host's shards and return the totals to each shard.

A shard has about as many keys as tokens, so keys are shuffled as packed, sorted arrays, one per key
range. Each task aggregates one range, in which even the most frequent key has one entry per shard.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from halfstar.llm.batches import iter_utf8_bytes
from halfstar.session import register_pickle_by_value

register_pickle_by_value(__name__)

COUNTS_SCHEMA = "host LONG, shard LONG, key_range LONG, tally BINARY"

# Each range holds a quarter of a shard's worth of keys until the host has one range per partition.
# Ranges then grow, up to MAX_SHARDS_PER_RANGE shards' worth of keys.
RANGES_PER_SHARD = 4
MAX_SHARDS_PER_RANGE = 16


def range_count(n_shards: int, n_partitions: int) -> int:
    """Return the number of ranges to split a host's keys into."""
    min_ranges = math.ceil(n_shards / MAX_SHARDS_PER_RANGE)
    return max(min(RANGES_PER_SHARD * n_shards, n_partitions), min_ranges)


def build_count_rows(
    host: int,
    shard: int,
    n_ranges: int,
    keys: np.ndarray,
    counts: np.ndarray,
    key_bits: int = 64,
) -> pa.Table:
    """Pack a shard's ``counts`` of unsigned ``key_bits``-bit keys into ``COUNTS_SCHEMA`` rows."""
    keys, sums, _ = _sum_by_key(keys, counts)
    range_ids, offsets = np.unique(
        keys // max((2**key_bits - 1) // n_ranges, 1), return_index=True
    )
    serialized = map(
        _serialize_counts, np.split(keys, offsets)[1:], np.split(sums, offsets)[1:]
    )
    columns = {
        "host": np.full(len(range_ids), host, np.int64),
        "shard": np.full(len(range_ids), shard, np.int64),
        "key_range": range_ids.astype(np.int64),
        "tally": pa.array(serialized, pa.binary()),
    }
    return pa.table(columns)


def aggregate_host_counts(shard_counts: DataFrame, min_count: int) -> DataFrame:
    """Replace each count with its key's total for the host, dropping totals below ``min_count``."""

    def aggregate_range(rows: pa.Table) -> pa.Table:
        keys, counts = zip(*map(_deserialize_counts, iter_utf8_bytes(rows["tally"])))
        _, sums, inverse = _sum_by_key(np.concatenate(keys), np.concatenate(counts))
        totals = np.split(
            sums[inverse],
            np.cumsum([len(shard_keys) for shard_keys in keys[:-1]], dtype=int),
        )
        serialized = (
            _serialize_counts(shard_keys[n >= min_count], n[n >= min_count])
            for shard_keys, n in zip(keys, totals)
        )
        return rows.drop_columns("tally").append_column(
            "tally", pa.array(serialized, pa.binary())
        )

    return shard_counts.groupBy("host", "key_range").applyInArrow(
        aggregate_range, COUNTS_SCHEMA
    )


def read_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize ``COUNTS_SCHEMA`` rows into arrays of keys and counts."""
    empty = np.empty(0, np.uint64), np.empty(0, np.int64)
    keys, counts = zip(empty, *map(_deserialize_counts, iter_utf8_bytes(rows["tally"])))
    return np.concatenate(keys), np.concatenate(counts)


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted unique keys, their summed counts and each input key's index among them."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(inverse, counts).astype(np.int64), inverse


def _serialize_counts(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Compress key deltas and counts by byte plane. Deltas are small, so high bytes compress well."""
    values = np.concatenate(
        [np.diff(keys, prepend=np.uint64(0)), counts.astype(np.uint64)]
    )
    byte_planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T.copy()
    return zstandard.compress(byte_planes.tobytes(), 1)


def _deserialize_counts(tally: bytes) -> tuple[np.ndarray, np.ndarray]:
    byte_planes = np.frombuffer(zstandard.decompress(tally), np.uint8).reshape(8, -1)
    deltas, counts = byte_planes.T.copy().view("<u8").reshape(2, -1)
    return np.cumsum(deltas), counts.astype(np.int64)
