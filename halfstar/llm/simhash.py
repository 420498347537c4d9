"""Near-duplicate document detection by Hamming distance between SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import iter_utf8_bytes
from halfstar.llm.components import roots
from halfstar.llm.rows import DOC_KEY, first_occurrence, pack_with_doc_key
from halfstar.llm.vantage import SHARD_SIZE, find_spanning_edges
from halfstar.operators.joins import semi_join, lookup
from halfstar.operators.partitioning import ensure_parallelism
from halfstar.operators.ranking import get_top_k_per_group
from halfstar.session import register_pickle_by_value
from halfstar.sources.scratch import materialize, release

register_pickle_by_value(__name__)

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
SHINGLES_PER_BATCH = 65_535


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a SimHash: the bits set in over half the XXH64 hashes of the text's word shingles.

    Words are split on ASCII whitespace and only A-Z are lowercased. Every occurrence of a shingle
    is counted. A text with fewer than ``shingle_words`` words forms a single shingle, and a text
    with no words has fingerprint zero.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    while len(hash_batch := np.fromiter(islice(hashes, SHINGLES_PER_BATCH), "<u8")):
        bits = np.unpackbits(hash_batch.view(np.uint8), bitorder="little").reshape(
            -1, 64
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    majority_bits = np.packbits(
        2 * bit_counts > len(words) - width + 1, bitorder="little"
    )
    return int.from_bytes(majority_bits.tobytes(), "little")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each ``(doc_id, text)`` row.

    Fingerprints are signed 64-bit integers, connected when their Hamming distance is at most
    ``max_distance``. ``component_id`` is the lowest id in the connected component, and is null only
    if all of its ids are null. Null and empty texts have fingerprint zero and are grouped like any
    other. Texts are never truncated, duplicate rows are preserved, and other columns are ignored.
    Empty input gives an empty result.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    members = _group_fingerprints(fingerprints, max_distance, shard_size)
    component_ids = materialize(
        members.groupBy("root").agg(F.min("first.doc_id").alias("component_id"))
    )
    assignments = materialize(
        lookup(members, component_ids, "root").select("fingerprint", "component_id")
    )
    release(members, component_ids)
    return lookup(
        fingerprints.select("doc_id", "fingerprint"), assignments, "fingerprint"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`find_near_duplicate_groups` group.

    The row with the lowest id is kept. Null ids sort last, and ties are broken by text hash, then
    by row hash.
    """
    members = _group_fingerprints(
        _compute_fingerprints(docs, shingle_words), max_distance, shard_size
    )
    first_docs = members.groupBy("root").agg(F.min("first").alias("first"))
    candidates = semi_join(
        pack_with_doc_key(docs),
        materialize(first_docs.select("first.doc", "first.digest")),
    )
    row_hash = F.xxhash64(F.col("row").cast("string"))
    return get_top_k_per_group(candidates, DOC_KEY, [row_hash], 1).select("row.*")


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Compute and materialize ``(doc, digest, doc_id, fingerprint)`` for each row."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = (
                fingerprint(text, shingle_words)
                for text in iter_utf8_bytes(batch["text"])
            )
            signed = pa.array(np.fromiter(fingerprints, np.uint64).view(np.int64))
            yield batch.drop_columns("text").append_column("fingerprint", signed)

    texts = pack_with_doc_key(ensure_parallelism(docs)).selectExpr(
        *DOC_KEY,
        "CAST(row.doc_id AS LONG) AS doc_id",
        "CAST(row.text AS STRING) AS text",
    )
    schema = "doc LONG, digest LONG, doc_id LONG, fingerprint LONG"
    return materialize(texts.mapInArrow(hash_texts, schema))


def _group_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Materialize each distinct fingerprint with its ``first`` document and component ``root``."""
    vertices = materialize(
        fingerprints.groupBy("fingerprint").agg(first_occurrence("doc_id"))
    )
    components = roots(find_spanning_edges(vertices, max_distance, shard_size)).toDF(
        "fingerprint", "root"
    )
    joined = vertices.join(components, "fingerprint", "left")
    members = materialize(joined.withColumn("root", F.coalesce("root", "fingerprint")))
    release(vertices)
    return members
