"""Vectorized byte-pair encoding (BPE) merges for batches of words, using contiguous rank arrays."""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd

from halfstar.session import register_pickle_by_value

register_pickle_by_value(__name__)

NO_MERGE = np.iinfo(np.int32).max
END_MARKER = -1

# Scanning for the minimum rank is quadratic in word length, so longer words use a heap.
MAX_SHORT_WORD_LENGTH = 128


@dataclass(frozen=True)
class MergeTable:
    """Maps each mergeable token pair to its rank, and each rank to the merged token."""

    pairs: pd.Index
    ranks: np.ndarray
    merged: np.ndarray

    @classmethod
    def of(cls, merges: Mapping[tuple[int, int], int]) -> MergeTable:
        """Build the table from a mapping of token pairs to merged tokens, ordered by rank."""
        left, right = np.array(list(merges), np.int64).reshape(-1, 2).T
        ranks = np.append(np.arange(len(merges)), NO_MERGE).astype(np.int32)
        return cls(
            pd.Index((left << 32) + right),
            ranks,
            np.fromiter(merges.values(), np.int32),
        )

    def apply(
        self, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Apply merges to each word in ``tokens`` in place and return the new token counts."""
        merged_lengths = self._merge_short(tokens, starts, lengths)
        long_words = np.flatnonzero(lengths > MAX_SHORT_WORD_LENGTH)
        rank_by_pair = (
            dict(zip(self.pairs.tolist(), self.ranks.tolist()))
            if len(long_words)
            else {}
        )
        for word in long_words:
            word_tokens = tokens[starts[word] : starts[word] + lengths[word]]
            parts = self._merge_long(word_tokens.tolist(), rank_by_pair)
            word_tokens[: len(parts)], merged_lengths[word] = parts, len(parts)
        return merged_lengths

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = (left.astype(np.int64) << 32) + right
        return self.ranks[self.pairs.get_indexer(pairs.ravel())].reshape(pairs.shape)

    def _merge_short(
        self, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Merge short words in lockstep, with one row of tokens and adjacent-pair ranks per word.

        Each iteration merges the lowest-ranked pair in every row and recomputes the two adjacent
        ranks. This shortens the rows by one token, and words of the new length are then added.
        """
        merged_lengths = lengths.copy()
        max_length = int(lengths[lengths <= MAX_SHORT_WORD_LENGTH].max(initial=0))
        words = np.empty(0, np.int64)
        parts, ranks = np.empty((2, 0, max_length + 1), np.int32)
        for width in range(max_length, 0, -1):
            columns = np.arange(width + 1)
            new_words = np.flatnonzero(lengths == width)
            new_parts = np.full((len(new_words), width + 2), END_MARKER, np.int32)
            new_parts[:, :width] = tokens[starts[new_words, None] + columns[:width]]
            words = np.append(words, new_words)
            parts = np.vstack([parts, new_parts[:, :-1]])
            ranks = np.vstack([ranks, self._rank(new_parts[:, :-1], new_parts[:, 1:])])

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(words)), merge_pos]
            done = min_ranks == NO_MERGE
            tokens[starts[words[done], None] + columns[:width]] = parts[done, :width]
            merged_lengths[words[done]] = width

            keep_mask = (columns != merge_pos[:, None] + 1) & ~done[:, None]
            parts = parts[keep_mask].reshape(-1, width)
            ranks = ranks[keep_mask].reshape(-1, width)
            words = words[~done]
            merge_pos = merge_pos[~done]
            rows = np.arange(len(parts))
            parts[rows, merge_pos] = self.merged[min_ranks[~done]]
            for left in (np.maximum(merge_pos - 1, 0), merge_pos):
                ranks[rows, left] = self._rank(parts[rows, left], parts[rows, left + 1])
        return merged_lengths

    def _merge_long(
        self, parts: list[int], rank_by_pair: Mapping[int, int]
    ) -> list[int]:
        """Merge one word in the same order as ``_merge_short``, using a heap and a linked list."""
        parts.append(END_MARKER)
        prev_pos = list(range(-1, len(parts)))
        next_pos = list(range(1, len(parts) + 1))

        def get_rank(pos: int) -> int:
            return rank_by_pair.get((parts[pos] << 32) + parts[next_pos[pos]], NO_MERGE)

        heap = sorted((get_rank(pos), pos) for pos in range(len(parts) - 1))
        while heap[0][0] != NO_MERGE:
            min_rank, pos = heapq.heappop(heap)
            if get_rank(pos) == min_rank:
                parts[pos], parts[next_pos[pos]] = (
                    int(self.merged[min_rank]),
                    END_MARKER,
                )
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for left in {max(prev_pos[pos], 0), pos}:
                    heapq.heappush(heap, (get_rank(left), left))
        return [part for part in parts if part != END_MARKER]
