"""Exact deduplication of long substrings by prefix-free parsing, keeping the first occurrence.

Identical windows have identical triggers, so the corpus's suffixes can be sharded by trigger and
each shard sorted independently. A trigger that occurs once cannot be part of a duplicate, so its
phrase is not sent to a shard. For repeated triggers, only the first occurrence of each phrase's
bytes is sent. Each shard reports which windows are first occurrences; all other windows of a
repeated trigger are duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import slice_batches, iter_utf8_bytes
from halfstar.llm.parsing import PhraseParser
from halfstar.llm.rows import (
    DOC_KEY,
    first_occurrence,
    pack_with_doc_key,
    select_keyed_texts,
    flag_matching_keys,
    text_or_empty,
)
from halfstar.operators.joins import semi_join, lookup
from halfstar.operators.partitioning import ensure_parallelism
from halfstar.session import register_pickle_by_value, get_shuffle_partitions
from halfstar.sources.scratch import freeing_shuffles, materialize, release

register_pickle_by_value(__name__)

MIN_BYTES = 100
PHRASES_PER_SHARD = 50_000
TEXT_COMPRESSION = "zstd"

RANGE_SCHEMA = "doc LONG, digest LONG, start INT, stop INT"
SPAN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    phrases_per_shard: int = PHRASES_PER_SHARD,
) -> DataFrame:
    """Return ``(doc_id, n_bytes, spans, kept)`` for each ``(doc_id, text)`` row.

    A byte of the UTF-8 text is removed if it is part of a substring of length ``min_bytes`` that
    also starts earlier in the same document or occurs in one with a lower id. Substrings may
    overlap, never cross documents, and are matched against the original input. ``spans`` lists the
    maximal removed ranges as ``(start, end)``. ``kept`` holds the remaining bytes; a span boundary
    may split a multi-byte character.

    Texts may have any length, and null text is treated as empty. Null ids sort last, and texts that
    share an id are ordered by hash. Duplicate rows count as one document and get the same result.
    Other columns are ignored, and empty input gives an empty result.
    """
    parser = PhraseParser.create(min_bytes, math.ceil(min_bytes / 3))
    with freeing_shuffles(docs.sparkSession):
        shared_phrases = _find_shared_phrases(docs, parser)
        unique_phrases = _extract_phrase_bytes(docs, shared_phrases, parser)
        ranges = _find_first_occurrence_ranges(
            unique_phrases, parser, phrases_per_shard
        )
        ranges_by_doc = ranges.groupBy(*DOC_KEY).agg(
            F.collect_list(F.array("start", "stop")).alias("firsts")
        )
        dedup_metadata = materialize(
            shared_phrases.join(ranges_by_doc, list(DOC_KEY), "left")
        )
    release(shared_phrases, unique_phrases)

    def deduplicate_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            texts = list(iter_utf8_bytes(batch["text"]))
            row_metadata = zip(
                _to_matrices(batch["phrases"], 3), _to_matrices(batch["firsts"], 2)
            )
            spans = [
                _compute_removed_spans(phrases, first_ranges, min_bytes)
                for phrases, first_ranges in row_metadata
            ]
            columns = {
                "doc_id": batch["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "spans": pa.array(spans, SPAN_TYPE),
                "kept": pa.array(map(_remove_spans, texts, spans), pa.binary()),
            }
            yield pa.record_batch(columns)

    doc_id = F.col("row.doc_id").cast("long")
    text = text_or_empty("row.text")
    keyed_docs = pack_with_doc_key(docs).select(
        *DOC_KEY, doc_id.alias("doc_id"), text.alias("text")
    )
    schema = "doc_id LONG, n_bytes LONG, spans ARRAY<STRUCT<start LONG, end LONG>>, kept BINARY"
    return lookup(keyed_docs, dedup_metadata, *DOC_KEY).mapInArrow(
        deduplicate_texts, schema
    )


def _find_shared_phrases(docs: DataFrame, parser: PhraseParser) -> DataFrame:
    """Materialize each document's ``phrases`` whose trigger occurs more than once.

    Each phrase is represented as ``[start, windows, size]``.
    """

    def parse_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            phrases_by_doc = [
                parser.phrases(text) for text in iter_utf8_bytes(batch["text"])
            ]
            *phrase_fields, triggers = np.concatenate(phrases_by_doc, axis=1)
            columns = dict(
                zip(("start", "windows", "size"), np.int32(phrase_fields)),
                trigger=triggers,
            )
            yield _with_keys(
                batch, [phrases.shape[1] for phrases in phrases_by_doc], columns
            )

    schema = "doc LONG, digest LONG, start INT, windows INT, size INT, trigger LONG"
    phrases = materialize(
        select_keyed_texts(ensure_parallelism(docs)).mapInArrow(parse_phrases, schema)
    )
    repeated_triggers = materialize(
        phrases.groupBy("trigger").count().filter("count > 1").drop("count")
    )
    phrase_set = F.collect_set(F.array("start", "windows", "size")).alias("phrases")
    shared_phrases = materialize(
        semi_join(phrases, repeated_triggers).groupBy(*DOC_KEY).agg(phrase_set)
    )
    release(phrases, repeated_triggers)
    return shared_phrases


def _extract_phrase_bytes(
    docs: DataFrame, shared_phrases: DataFrame, parser: PhraseParser
) -> DataFrame:
    """Materialize the first occurrence of each shared phrase.

    ``spelled`` holds the bytes from the start of the phrase to the end of its last window.
    """

    def extract_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            phrases_by_doc = list(_to_matrices(batch["phrases"], 3))
            phrase_bytes = [
                text[start : start + n_windows + parser.length - 1]
                for text, phrases in zip(iter_utf8_bytes(batch["text"]), phrases_by_doc)
                for start, n_windows, _ in phrases.tolist()
            ]
            starts, _, sizes = np.concatenate(phrases_by_doc).T
            columns = {
                "start": starts,
                "size": sizes,
                "spelled": pa.array(phrase_bytes, pa.binary()),
            }
            yield _with_keys(batch, list(map(len, phrases_by_doc)), columns)

    texts = lookup(select_keyed_texts(docs), shared_phrases, *DOC_KEY).filter(
        "phrases IS NOT NULL"
    )
    schema = "doc LONG, digest LONG, start INT, size INT, spelled BINARY"
    # Materialize here so that the text shuffle is freed before the phrase shuffle starts.
    occurrences = materialize(texts.mapInArrow(extract_bytes, schema), TEXT_COMPRESSION)
    deduplicated = occurrences.groupBy("spelled", "size").agg(first_occurrence("start"))
    trigger_bytes = F.substring(
        "spelled", F.col("size") - parser.trigger + 1, parser.trigger
    )
    trigger_hash = F.xxhash64(trigger_bytes).alias("trigger")
    unique_phrases = materialize(
        deduplicated.select("first.*", "size", "spelled", trigger_hash),
        TEXT_COMPRESSION,
    )
    release(occurrences)
    return unique_phrases


def _find_first_occurrence_ranges(
    phrases: DataFrame, parser: PhraseParser, phrases_per_shard: int
) -> DataFrame:
    """Return ``(doc, digest, start, stop)`` ranges of the windows that are first occurrences.

    To handle skew, triggers with more than ``phrases_per_shard`` distinct phrases are exploded into
    individual windows and grouped by window content instead.
    """

    def find_shard_ranges(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([(name, "ascending") for name in (*DOC_KEY, "start")])
        is_first = parser.first_windows(shard["spelled"], shard["size"].to_numpy())
        row_indices, boundaries = np.nonzero(
            np.diff(is_first, axis=1, prepend=False, append=False)
        )
        offsets = np.int32(shard["start"].to_numpy()[row_indices] + boundaries)
        keys = {name: shard[name].take(row_indices[::2]) for name in DOC_KEY}
        return pa.table({**keys, "start": offsets[::2], "stop": offsets[1::2]})

    hot_triggers = (
        phrases.groupBy("trigger").count().filter(F.col("count") > phrases_per_shard)
    )
    flagged = flag_matching_keys(phrases, hot_triggers.select("trigger"))
    min_shards = math.ceil(phrases.count() / phrases_per_shard)
    shard_id = F.pmod(
        "trigger", F.lit(max(min_shards, get_shuffle_partitions(phrases.sparkSession)))
    )
    sharded = (
        flagged.filter("NOT listed")
        .withColumn("shard", shard_id)
        .drop("trigger", "listed")
    )

    window_offsets = F.sequence(F.lit(0), F.length("spelled") - parser.length)
    hot_trigger_ranges = (
        flagged.filter("listed")
        .withColumn("shift", F.explode(window_offsets))
        .withColumn("start", F.col("start") + F.col("shift"))
        .groupBy(F.substring("spelled", F.col("shift") + 1, parser.length))
        .agg(first_occurrence("start"))
        .selectExpr("first.*", "first.start + 1 AS stop")
    )
    return (
        sharded.groupBy("shard")
        .applyInArrow(find_shard_ranges, RANGE_SCHEMA)
        .unionByName(hot_trigger_ranges)
    )


def _compute_removed_spans(
    phrases: np.ndarray, first_ranges: np.ndarray, window_size: int
) -> list[tuple[int, int]]:
    """Return the merged byte spans of windows that are in ``phrases`` but not ``first_ranges``."""
    if not len(phrases):
        return []
    # First-occurrence ranges lie within the phrases, so an offset bounds a duplicate range only if
    # it occurs an odd number of times.
    boundaries = np.concatenate(
        [phrases[:, 0], phrases[:, 0] + phrases[:, 1], first_ranges.ravel()]
    )
    offsets, counts = np.unique(boundaries, return_counts=True)
    starts, stops = offsets[counts % 2 == 1].reshape(-1, 2).T
    ends = stops + window_size - 1
    has_gap = starts[1:] > ends[:-1]
    return list(
        zip([*starts[:1], *starts[1:][has_gap]], [*ends[:-1][has_gap], *ends[-1:]])
    )


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


def _to_matrices(column: pa.ListArray, width: int) -> list[np.ndarray]:
    """Convert each row's nested list to a ``width``-column matrix. Null gives an empty matrix."""
    values = column.flatten().flatten().to_numpy().reshape(-1, width)
    return np.split(
        values, column.value_lengths().fill_null(0).to_numpy().cumsum()[:-1]
    )


def _with_keys(
    batch: pa.RecordBatch, counts: list[int], columns: dict
) -> pa.RecordBatch:
    keys = {name: np.repeat(batch[name].to_numpy(), counts) for name in DOC_KEY}
    return pa.record_batch({**keys, **columns})
