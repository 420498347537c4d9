"""Prefix-free parsing, and suffix ordering of a corpus from its dictionary and parse.

A rolling hash selects trigger strings, and each phrase ends with a trigger. The text at any corpus
position is therefore a phrase suffix followed by a parse suffix. Ranking the former within the
dictionary of distinct phrases and the latter within the parse orders all positions without sorting
the text itself. The more repetitive the corpus, the smaller the dictionary and the parse.

Only a suffix's window, its first ``length`` bytes, is compared. A window's trigger is its minimizer
(the substring with the lowest hash), rather than a substring whose hash is divisible by a modulus.
This guarantees that every window has a trigger, that phrase length is bounded, and that identical
windows split into phrase and parse at the same offset.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.session import register_pickle_by_value

register_pickle_by_value(__name__)

BASE = 0x9E3779B97F4A7C15
WINDOWS_PER_BATCH = 1 << 15

# A hash's low bits are replaced by its position, so one minimum finds both (leftmost on ties).
POSITION_MASK = np.uint64((1 << 20) - 1)


@dataclass(frozen=True)
class PhraseParser:
    """Splits texts into phrases, using ``length``-byte windows and ``trigger``-byte triggers."""

    length: int
    trigger: int
    powers: np.ndarray
    inverse_powers: np.ndarray

    @classmethod
    def create(cls, length: int, trigger: int) -> PhraseParser:
        if not 0 < trigger < length <= WINDOWS_PER_BATCH:
            raise ValueError(f"need 0 < trigger < length <= {WINDOWS_PER_BATCH}")
        bases = BASE, pow(BASE, -1, 2**64)
        power_tables = (
            np.full(WINDOWS_PER_BATCH + length, base, np.uint64).cumprod()
            for base in bases
        )
        return cls(length, trigger, *power_tables)

    def phrases(self, text: bytes) -> np.ndarray:
        """Return an array with rows ``start, windows, size, trigger`` and one column per phrase.

        A phrase is ``size`` bytes long and ends with the trigger whose hash is ``trigger``. It
        represents the ``windows`` consecutive windows from ``start`` that share that trigger.
        """
        data = np.frombuffer(text, np.uint8)
        results = [np.empty((4, 0), np.int64)]
        for offset in range(0, len(data) - self.length + 1, WINDOWS_PER_BATCH):
            hashes = self._rolling_hashes(
                data[offset : offset + WINDOWS_PER_BATCH + self.length - 1]
            )
            minimizers = self._lowest_in_window(hashes)
            boundaries = np.flatnonzero(
                np.concatenate([[True], minimizers[1:] != minimizers[:-1], [True]])
            )
            starts = boundaries[:-1]
            positions = (minimizers[starts] & POSITION_MASK).astype(np.int64)
            sizes = positions + self.trigger - starts
            triggers = hashes[positions].view(np.int64)
            results.append(
                np.array([offset + starts, boundaries[1:] - starts, sizes, triggers])
            )
        return np.concatenate(results, axis=1)

    def first_windows(
        self, phrase_texts: pa.ChunkedArray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return a mask of each phrase's windows that don't occur in any earlier phrase.

        Phrases must be in corpus order and include every phrase that shares one of their triggers.
        Each entry of ``phrase_texts`` holds a phrase's bytes followed by the parse, up to the end
        of the phrase's last window.
        """
        phrases, parse, tail_sizes = self._split(phrase_texts, sizes)
        dictionary, phrase_ids = _distinct_rows(phrases)
        parse_suffixes, parse_ranks = _distinct_rows(parse)
        lcp = np.concatenate(
            [[0], (parse_suffixes[1:] != parse_suffixes[:-1]).argmax(axis=1)]
        )

        is_first = np.zeros((len(sizes), self.length - self.trigger + 1), bool)
        for size, suffix_ranks in self._dictionary_suffix_ranks(dictionary):
            rows = np.flatnonzero((sizes >= size) & (size + tail_sizes >= self.length))
            parse_intervals = np.cumsum(lcp < self.length - size)[parse_ranks[rows]]
            window_keys = (
                suffix_ranks[phrase_ids[rows]] * (len(lcp) + 1) + parse_intervals
            )
            first_rows = rows[np.unique(window_keys, return_index=True)[1]]
            is_first[first_rows, sizes[first_rows] - size] = True
        return is_first

    def _dictionary_suffix_ranks(
        self, dictionary: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the dictionary's suffix ranks for each size, induced from the previous size."""
        ranks = _distinct_rows(dictionary[:, -self.trigger :])[1]
        yield self.trigger, ranks
        for size in range(self.trigger + 1, self.length + 1):
            sort_keys = dictionary[:, -size].astype(np.int64) * len(ranks) + ranks
            ranks = np.unique(sort_keys, return_inverse=True)[1]
            yield size, ranks

    def _split(
        self, phrase_texts: pa.ChunkedArray, sizes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Align rows at their phrase ends and return the phrases, the tails and the tail sizes."""
        tail_sizes = pc.binary_length(phrase_texts).to_numpy() - sizes
        offsets = np.arange(-self.length, self.length - self.trigger)
        aligned = np.zeros((len(sizes), len(offsets)), np.uint8)
        content = np.frombuffer(b"".join(phrase_texts.to_pylist()), np.uint8)
        aligned[(offsets >= -sizes[:, None]) & (offsets < tail_sizes[:, None])] = (
            content
        )
        return aligned[:, : self.length], aligned[:, self.length :], tail_sizes

    def _rolling_hashes(self, data: np.ndarray) -> np.ndarray:
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self.powers[1 : len(prefix_sums)], out=prefix_sums[1:])
        shifted = prefix_sums[self.trigger :] - prefix_sums[: -self.trigger]
        return shifted * self.inverse_powers[: len(shifted)]

    def _lowest_in_window(self, hashes: np.ndarray) -> np.ndarray:
        minima = (hashes & ~POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        target_span = self.length - self.trigger + 1
        while span < target_span:
            step = min(span, target_span - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        return minima


def _distinct_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct rows of a byte matrix and each input row's index into them."""
    width = matrix.shape[1]
    rows = np.ascontiguousarray(matrix).view(f"S{width}").ravel()
    distinct, inverse = np.unique(rows, return_inverse=True)
    return distinct.view(np.uint8).reshape(-1, width), inverse
