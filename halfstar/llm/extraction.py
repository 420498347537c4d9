"""Main text extraction for web pages, by removing boilerplate repeated across a host's pages.

Large hosts are split into shards, which doesn't affect the result. Each shard uses a suffix array
to count the pages containing each n-gram, and the counts are aggregated per host in two passes. The
first pass groups by a short prefix of each n-gram's hash. It shuffles little data and can only
overcount, so it never discards a repeated n-gram. The second pass computes exact counts for the
remaining candidates, grouping by the full hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice
from struct import iter_unpack, pack

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import slice_batches, iter_utf8_bytes
from halfstar.llm.boilerplate import (
    COMMON,
    EVERYWHERE,
    UNIQUE,
    TokenStreams,
    remove_boilerplate,
    token_stream,
)
from halfstar.llm.markup import Block, parse_blocks
from halfstar.llm.rows import text_or_empty
from halfstar.llm.tallies import (
    COUNTS_SCHEMA,
    aggregate_host_counts,
    range_count,
    read_counts,
    build_count_rows,
)
from halfstar.llm.urls import extract_host
from halfstar.operators.joins import lookup
from halfstar.operators.partitioning import estimate_size_bytes, ensure_parallelism
from halfstar.session import register_pickle_by_value, get_shuffle_partitions
from halfstar.sources.scratch import materialize

register_pickle_by_value(__name__)

# Within these bounds, shard size is capped at the average input size per shuffle partition.
MIN_SHARD_BYTES = 64 * 1024
SHARD_BYTES = 2 * 1024 * 1024
SHARD_KEY = ("host", "shard")

# The hash key of the empty string. Every page contains it, so its total is the host's page count.
PAGE_COUNT_KEY = np.uint64(0)

# The struct format for a block's ``zone``, ``family`` and uncertainty flag.
BLOCK_METADATA_FORMAT = "<bi?"


@dataclass(frozen=True)
class RepetitionThresholds:
    """Thresholds for classifying an n-gram of ``min_tokens`` tokens as common or host-wide."""

    min_tokens: int = 6
    common_pages: int = 2
    everywhere_share: float = 0.8

    def spread(self, page_counts: np.ndarray, n_pages: int) -> np.ndarray:
        """Return each block's repetition level, given its page count and the host's ``n_pages``."""
        is_host_wide = page_counts >= max(
            self.everywhere_share * n_pages, self.common_pages
        )
        return np.select(
            [is_host_wide, page_counts >= self.common_pages],
            [EVERYWHERE, COMMON],
            UNIQUE,
        )


def extract_main_text(
    pages: DataFrame,
    repetition: RepetitionThresholds = RepetitionThresholds(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``(page_id, url, text)`` for every ``(page_id, url, html)`` row.

    ``text`` contains the page's remaining blocks in order, one per line. A block is removed if it
    is covered by n-grams repeated across the host's pages, or if the markup identifies it as
    boilerplate, which also catches one-off ads and user comments.

    Pages are never truncated, and null or empty HTML gives empty text. URLs without a host are
    grouped as one host. Every row is treated as a page, including duplicates and rows without an
    id; duplicate pages are counted once and keep their main content. Other columns are ignored, and
    empty input gives empty output.
    """
    rows = ensure_parallelism(pages).select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.xxhash64(extract_host(text_or_empty("url"))).alias("host"),
        text_or_empty("html").alias("html"),
    )
    min_tokens = repetition.min_tokens
    min_pages = repetition.common_pages
    partitions = get_shuffle_partitions(pages.sparkSession)
    bytes_per_partition = max(estimate_size_bytes(pages) // partitions, MIN_SHARD_BYTES)
    shards = _parse_and_shard(rows, min(shard_bytes, bytes_per_partition))

    def count_candidates(shard: pa.Table, candidates: pa.Table) -> pa.Table:
        streams = TokenStreams.concatenate(_decompress_streams(shard))
        bits = shard["bits"][0].as_py()
        prefixes, _ = read_counts(candidates)
        ngram_counts = streams.pages_with(
            prefixes, bits, min_tokens, _canonical_page_mask(shard)
        )
        return _build_shard_counts(shard, partitions, *ngram_counts)

    def extract_texts(shard: pa.Table, ngram_counts: pa.Table) -> pa.Table:
        texts = pa.array(
            _extract_shard_texts(shard, ngram_counts, repetition), pa.string()
        )
        return shard.select(["page_id", "url"]).append_column("text", texts)

    shard_counts = _apply_per_shard(
        shards, _candidates(shards, repetition), count_candidates, COUNTS_SCHEMA
    )
    repeated_ngrams = aggregate_host_counts(shard_counts, min_pages)
    return _apply_per_shard(
        shards, repeated_ngrams, extract_texts, "page_id LONG, url STRING, text STRING"
    )


def _with_host_sizes(rows: DataFrame, shard_bytes: int) -> DataFrame:
    """Add per-host ``n_shards`` and ``bits``, a hash prefix length that avoids most collisions."""
    n_shards_by_size = F.ceil(F.col("bytes") / shard_bytes)
    size_aggs = F.sum(F.octet_length("html")).alias("bytes"), F.count("*").alias(
        "n_pages"
    )
    large_hosts = materialize(
        rows.groupBy("host").agg(*size_aggs).filter(n_shards_by_size > 1)
    )
    bits = F.ceil(F.log2(F.coalesce("bytes", F.lit(shard_bytes)))) + 2
    return lookup(rows, large_hosts, "host").select(
        *rows.columns,
        F.coalesce(F.least(n_shards_by_size, "n_pages"), F.lit(1)).alias("n_shards"),
        F.least(bits, F.lit(64)).alias("bits"),
    )


def _parse_and_shard(rows: DataFrame, shard_bytes: int) -> DataFrame:
    """Parse and shard pages as compressed token streams. All three passes reuse this shuffle.

    A stream's hash determines its primary shard. Each task sends its first copy of the stream there
    and distributes duplicates round-robin over the following shards to avoid skew.
    """

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor().compress
        duplicate_counts: dict[tuple[int, int], int] = {}

        def assign_shard(stream: bytes, host: int, n_shards: int) -> tuple[int, bool]:
            digest = xxhash.xxh3_64_intdigest(stream)
            copy_index = duplicate_counts[host, digest] = (
                duplicate_counts.get((host, digest), -1) + 1
            )
            return (digest + copy_index) % n_shards, copy_index == 0

        for batch in slice_batches(batches, "html"):
            parsed = [
                parse_blocks(html.decode(errors="replace"))
                for html in iter_utf8_bytes(batch["html"])
            ]
            streams = list(map(token_stream, parsed))
            host_columns = batch["host"].to_pylist(), batch["n_shards"].to_pylist()
            shard_ids, is_first_copy = zip(*map(assign_shard, streams, *host_columns))
            columns = {
                **{
                    name: batch[name]
                    for name in ("host", "n_shards", "bits", "page_id", "url")
                },
                "shard": pa.array(shard_ids, pa.int64()),
                "at_home": pa.array(is_first_copy),
                "stream": pa.array([compress(stream) for stream in streams]),
                "marks": pa.array(
                    [
                        b"".join(
                            pack(BLOCK_METADATA_FORMAT, *block[1:-1])
                            for block in blocks
                        )
                        for blocks in parsed
                    ]
                ),
            }
            yield pa.record_batch(columns)

    schema = (
        "host LONG, n_shards LONG, bits LONG, page_id LONG, url STRING, shard LONG, "
        "at_home BOOLEAN, stream BINARY, marks BINARY"
    )
    return (
        _with_host_sizes(rows, shard_bytes)
        .mapInArrow(parse_partition, schema)
        .repartition(*SHARD_KEY)
    )


def _candidates(shards: DataFrame, repetition: RepetitionThresholds) -> DataFrame:
    """Return page counts by hash prefix for each shard's n-grams that may repeat on the host.

    A shard never receives more candidates than it has n-grams, regardless of the host's size.
    """
    partitions = get_shuffle_partitions(shards.sparkSession)

    def count_prefixes(shard: pa.Table) -> pa.Table:
        streams = TokenStreams.concatenate(_decompress_streams(shard))
        bits = shard["bits"][0].as_py()
        ngram_counts = streams.strings(
            repetition.min_tokens, _canonical_page_mask(shard)
        )
        return _build_shard_counts(shard, partitions, *ngram_counts, bits)

    prefix_counts = shards.groupBy(*SHARD_KEY).applyInArrow(
        count_prefixes, COUNTS_SCHEMA
    )
    return aggregate_host_counts(prefix_counts, repetition.common_pages)


def _apply_per_shard(
    shards: DataFrame, counts: DataFrame, func: Callable[..., pa.Table], schema: str
) -> DataFrame:
    """Cogroup pages and ``counts`` by shard, and apply ``func`` to each group."""
    grouped_pages, grouped_counts = (
        df.toDF(*df.columns).groupBy(*SHARD_KEY) for df in (shards, counts)
    )
    return grouped_pages.cogroup(grouped_counts).applyInArrow(func, schema)


def _build_shard_counts(
    shard: pa.Table,
    partitions: int,
    names: np.ndarray,
    page_counts: np.ndarray,
    bits: int = 64,
) -> pa.Table:
    """Build a shard's count rows, keyed by the top ``bits`` of the n-gram hashes in ``names``.

    The shard's deduplicated page count is included under ``PAGE_COUNT_KEY``.
    """
    *shard_key, n_shards = (shard[name][0].as_py() for name in (*SHARD_KEY, "n_shards"))
    names = np.append(names, PAGE_COUNT_KEY)
    page_counts = np.append(page_counts, _canonical_page_mask(shard).sum())
    return build_count_rows(
        *shard_key,
        range_count(n_shards, partitions),
        names >> (64 - bits),
        page_counts,
        bits,
    )


def _canonical_page_mask(shard: pa.Table) -> np.ndarray:
    """Return a deduplication mask that selects one copy of each page, in its primary shard."""
    pages = enumerate(
        zip(iter_utf8_bytes(shard["stream"]), shard["at_home"].to_pylist())
    )
    index_by_stream = {
        stream: i for i, (stream, is_first_copy) in pages if is_first_copy
    }
    return np.isin(np.arange(len(shard)), list(index_by_stream.values()))


def _decompress_streams(shard: pa.Table) -> list[bytes]:
    return list(
        map(zstandard.ZstdDecompressor().decompress, iter_utf8_bytes(shard["stream"]))
    )


def _extract_shard_texts(
    shard: pa.Table, ngram_counts: pa.Table, repetition: RepetitionThresholds
) -> Iterator[str]:
    streams, (hashes, totals) = _decompress_streams(shard), read_counts(ngram_counts)
    page_counts = TokenStreams.concatenate(streams).block_pages(
        hashes, totals, repetition.min_tokens
    )
    levels = repetition.spread(page_counts, totals[hashes == PAGE_COUNT_KEY].sum())
    block_stats = iter(levels.tolist()), iter(page_counts.tolist())
    for stream, packed_metadata in zip(streams, iter_utf8_bytes(shard["marks"])):
        lines = (line[1:].split("> ", 1) for line in stream.decode().split("\n"))
        annotated_lines = zip(
            iter_unpack(BLOCK_METADATA_FORMAT, packed_metadata), lines
        )
        blocks = [
            Block(tag, *metadata, text) for metadata, (tag, text) in annotated_lines
        ]
        yield remove_boilerplate(
            blocks, *(list(islice(values, len(blocks))) for values in block_stats)
        )
