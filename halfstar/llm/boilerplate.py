"""Detect boilerplate across a host's pages using a suffix array over their token streams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import repeat
from typing import NamedTuple

import numpy as np
import xxhash

from halfstar.llm.markup import ARTICLE, FURNITURE, Block
from halfstar.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Repetition levels: a block appears on one, several, or nearly all of its host's pages.
UNIQUE, COMMON, EVERYWHERE = range(3)

# A block counts as repeated if repeated n-grams cover this fraction of its tokens. This allows for
# variable content such as dates.
COVERAGE_THRESHOLD = 2 / 3

# HTML tags that hold authored content. Paragraph text is by far the most likely to be the body.
PROSE_TAGS = frozenset(
    "article blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
PARAGRAPH_WEIGHT = 10

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
TITLE_TOKEN = np.uint64(xxhash.xxh3_64_intdigest(b"<h1>"))


def token_stream(blocks: Iterable[Block]) -> bytes:
    """Serialize a page as one line per block: a tag token followed by the block's words."""
    return "".join([f"<{block.tag}> {block.text}\n" for block in blocks]).encode()


@dataclass(frozen=True)
class TokenStreams:
    """Concatenated token streams of several pages, with each token's page and block index."""

    tokens: np.ndarray
    page: np.ndarray
    block: np.ndarray

    @classmethod
    def concatenate(cls, streams: Sequence[bytes]) -> TokenStreams:
        hashed = [
            np.fromiter(map(xxhash.xxh3_64_intdigest, s.split()), np.uint64)
            for s in streams
        ]
        sizes = [
            line.count(b" ") + 1 for stream in streams for line in stream.splitlines()
        ]
        page = np.repeat(np.arange(len(hashed)), [len(tokens) for tokens in hashed])
        return cls(
            np.concatenate(hashed), page, np.repeat(np.arange(len(sizes)), sizes)
        )

    def strings(
        self, length: int, page_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and page count of every n-gram of ``length`` tokens.

        Only pages in ``page_mask`` are counted. N-grams that occur once are included, because they
        may also occur in another shard.
        """
        suffixes, interval = self.suffix_array(length)
        first_idx, page_counts = self._distinct_pages(suffixes, interval, page_mask)
        starts = self._starts(length)
        singletons = starts[np.isin(starts, suffixes, invert=True, kind="table")]
        hashes = self._names(np.concatenate([suffixes[first_idx], singletons]), length)
        return hashes, np.concatenate([page_counts, page_mask[self.page[singletons]]])

    def suffix_array(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffixes sorted by their first ``depth`` tokens, and their interval ids.

        Uses prefix doubling. A suffix is discarded as soon as its prefix is unique or it reaches
        the end of its page.
        """
        suffixes = np.arange(len(self.tokens))
        keys = self.tokens
        span = 1
        while len(suffixes):
            order = np.argsort(keys)
            keys = keys[order]
            is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
            is_repeated = ~(is_boundary[:-1] & is_boundary[1:])
            suffixes = suffixes[order[is_repeated]]
            interval = np.cumsum(is_boundary[:-1])[is_repeated]
            if span == depth:
                return suffixes, interval
            step = min(span, depth - span)
            rank = np.zeros(len(self.tokens), np.int64)
            rank[suffixes] = interval
            same_page = self.page[:-step] == self.page[step:]
            suffixes = np.flatnonzero(
                (rank[:-step] > 0) & (rank[step:] > 0) & same_page
            )
            keys = rank[suffixes] * (len(rank) + 1) + rank[suffixes + step]
            span = span + step
        return suffixes, suffixes

    def pages_with(
        self, prefixes: np.ndarray, bits: int, length: int, page_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`strings`, but only for hashes whose top ``bits`` bits are in ``prefixes``."""
        starts, _ = self._occurrences(prefixes, length, bits)
        hashes, hash_idx = np.unique(self._names(starts, length), return_inverse=True)
        return hashes, self._distinct_pages(starts, hash_idx, page_mask)[1]

    def block_pages(
        self, hashes: np.ndarray, page_counts: np.ndarray, length: int
    ) -> np.ndarray:
        """Return, per block, the highest page count at which the given n-grams still cover it, or 1.

        Titles also appear as link text on other pages, so a title counts as repeated only when its
        tag matches too.
        """
        starts, hash_idx = self._occurrences(hashes, length)
        coverage = np.ones(len(self.tokens), np.int64)
        match_counts = page_counts[hash_idx]
        for offset in range(length):
            coverage[starts + offset] = np.maximum(
                coverage[starts + offset], match_counts
            )
        sizes = np.bincount(self.block)
        ends = np.cumsum(sizes)
        min_covered = np.ceil(COVERAGE_THRESHOLD * sizes).astype(np.int64)
        counts = np.sort((self.block << 32) | coverage)[ends - min_covered] % 2**32
        tag_idx = ends - sizes
        return np.where(
            self.tokens[tag_idx] == TITLE_TOKEN,
            np.minimum(counts, coverage[tag_idx]),
            counts,
        )

    def _starts(self, length: int) -> np.ndarray:
        """Return the start offsets of n-grams of ``length`` tokens that lie within one page."""
        end_pages = self.page[length - 1 :]
        return np.flatnonzero(self.page[: len(end_pages)] == end_pages)

    def _occurrences(
        self, keys: np.ndarray, length: int, bits: int = 64
    ) -> tuple[np.ndarray, ...]:
        """Return the offsets and key indexes of n-grams whose top ``bits`` hash bits match a key."""
        starts = self._starts(length) if len(keys) else self.page[:0]
        prefixes = self._names(starts, length) >> (64 - bits)
        shift = max(bits - 20, 0)
        # Prefiltering on the top hash bits rules out most offsets more cheaply than a binary search.
        candidates = np.flatnonzero(
            np.isin(prefixes >> shift, keys >> shift, kind="table")
        )
        order = np.argsort(keys)
        key_idx = order[
            np.searchsorted(keys[order], prefixes[candidates]) % max(len(keys), 1)
        ]
        is_match = keys[key_idx] == prefixes[candidates]
        return starts[candidates[is_match]], key_idx[is_match]

    def _names(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Hash the n-gram at each start offset. Hashes are consistent across shards."""
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(length):
            hashes = (hashes + self.tokens[offset:][starts]) * HASH_MULTIPLIER
        return hashes

    def _distinct_pages(
        self, starts: np.ndarray, group_ids: np.ndarray, page_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, per group, an index into ``starts`` and the distinct page count in ``page_mask``."""
        pairs, start_idx = np.unique(
            (group_ids << 32) | self.page[starts], return_index=True
        )
        _, first_idx = np.unique(pairs >> 32, return_index=True)
        return start_idx[first_idx], np.add.reduceat(
            page_mask[pairs % 2**32], first_idx, dtype=np.int64
        )


def remove_boilerplate(
    blocks: Sequence[Block],
    repeat_levels: Sequence[int],
    page_counts: Sequence[int] = (),
) -> str:
    """Return a page's text without repeated boilerplate or blocks marked up as non-content.

    If the page marks an article or main section, only that and the title are considered. The body
    is the block family with the most page-specific text. Articles can be duplicated, so a block
    counts as repeated only if it appears on more pages than the body. They can also be quoted, so
    prose in a marked article is always kept, and body blocks are removed only if they appear on
    nearly all pages.

    Other repeated blocks are removed. Before the title and after the body, the rest of their family
    is removed too, because one-off ads use the same kind of container as repeated ones.
    """
    main_zone = max((block.zone for block in blocks), default=FURNITURE)
    candidates = [
        _CountedBlock(block, level, n_pages)
        for block, level, n_pages in zip(
            blocks, repeat_levels, page_counts or repeat(1)
        )
        if block.zone != FURNITURE and (block.zone == main_zone or block.tag == "h1")
    ]
    body_family, article_range = _find_article_body(candidates)
    n_body_pages = _weighted_median(
        [
            (n, len(block.text))
            for block, _, n in candidates
            if block.family == body_family
        ]
    )

    def is_boilerplate(i: int, block: Block, level: int, n_pages: int) -> bool:
        if level == UNIQUE or n_pages <= n_body_pages:
            return False
        if block.doubted:
            return True
        if block.zone == ARTICLE:
            return (
                level == EVERYWHERE
                and block.family != body_family
                and block.tag not in PROSE_TAGS
            )
        return level == EVERYWHERE or not (
            i in article_range and block.tag in PROSE_TAGS
        )

    boilerplate_idx = {
        i for i, candidate in enumerate(candidates) if is_boilerplate(i, *candidate)
    }
    boilerplate_families = {candidates[i].block.family for i in boilerplate_idx} - {
        body_family
    }
    return "\n".join(
        block.text
        for i, (block, _, _) in enumerate(candidates)
        if i not in boilerplate_idx
        and (i in article_range or block.family not in boilerplate_families)
    )


class _CountedBlock(NamedTuple):
    block: Block
    level: int
    pages: int


def _find_article_body(candidates: Sequence[_CountedBlock]) -> tuple[int | None, range]:
    """Return the body's block family and the index range spanning the title and body.

    Families are scored by each block's weighted text length divided by its page count. Blocks that
    appear on nearly all pages only break ties.
    """
    title_idx = next((i for i, c in enumerate(candidates) if c.block.tag == "h1"), None)
    family_scores: dict[int, list[float]] = defaultdict(lambda: [0, 0])
    for block, level, n_pages in candidates:
        weight = PARAGRAPH_WEIGHT if block.tag == "p" else block.tag != "h1"
        family_scores[block.family][level == EVERYWHERE] += (
            weight * len(block.text) / n_pages
        )
    body_family = max(family_scores, key=family_scores.get, default=None)
    indexes = [
        i
        for i, c in enumerate(candidates)
        if c.block.family == body_family or i == title_idx
    ]
    return body_family, range(min(indexes, default=0), max(indexes, default=-1) + 1)


def _weighted_median(weighted_values: Sequence[tuple[int, int]]) -> int:
    """Return the lower weighted median of ``(value, weight)`` pairs, or 1 if there are none."""
    remaining = sum(weight for _, weight in weighted_values) / 2
    for value, weight in sorted(weighted_values):
        remaining -= weight
        if remaining <= 0:
            return value
    return 1
