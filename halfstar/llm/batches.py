"""Helpers for processing Arrow batches of text in bounded memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.session import register_pickle_by_value

register_pickle_by_value(__name__)

SLICE_BYTES = 2 * 1024 * 1024


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of about ``size`` bytes or list items of ``column``, at most one row over."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        lengths = length_fn(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        _, starts = np.unique((np.cumsum(lengths) - lengths) // size, return_index=True)
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Iterate over the UTF-8 bytes of each text, treating null as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indexes of the ranges given by ``starts`` and ``lengths``."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())
