"""BM25 document ranking for text queries that scores each distinct bag of terms only once.

A score depends only on a document's query term frequencies and its length normalization factor.
Documents that match on both form an equivalence class, which covers exact duplicates as well as
texts that differ only in non-query terms. Each class is scored once, and the top classes are
expanded to their member documents in id order.

Scores are integers, so they don't depend on summation order.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import slice_batches, spread, iter_utf8_bytes
from halfstar.llm.query_batches import query_batches
from halfstar.llm.rows import MAX_DOC_ID, text_or_empty
from halfstar.operators.joins import union_all
from halfstar.operators.partitioning import ensure_parallelism
from halfstar.operators.ranking import TOP_K, get_top_k_per_group
from halfstar.session import register_pickle_by_value
from halfstar.sources.scratch import freeing_shuffles, materialize, release
from halfstar.sources.tables import create_summary_df

register_pickle_by_value(__name__)

# BM25 parameters as integers: k1 in tenths and b in percent.
K1_TENTHS = 8
B_PERCENT = 75

# Fixed-point scales: IDF weights in thousandths, saturated term frequencies in millionths.
WEIGHT_SCALE = 1_000
SHARE_SCALE = 1_000_000

# Bytes of query text to process in one pass over the corpus.
ITEM_BATCH_BYTES = 4 * 1024 * 1024

RESULT_SCHEMA = "item_id LONG, rank INT, doc_id LONG, score LONG"

# Terms consist of letters, digits and non-ASCII bytes. Any other byte maps to a space.
_TERM_BYTES = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
).lower()

# A bag is encoded as (term id, term frequency) pairs, sorted by term id.
_POSTING = np.dtype([("term", "<u4"), ("tf", "<u4")])


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = TOP_K,
    batch_bytes: int = ITEM_BATCH_BYTES,
) -> DataFrame:
    """Return ``(item_id, rank, doc_id, score)`` for each item's top ``k`` documents with score > 0.

    ``docs`` is ``(doc_id, text)`` and ``items`` is ``(item_id, text)``; other columns are ignored.
    Texts are never truncated, and null or empty texts have no terms. Ties are broken by ascending
    ``doc_id``, nulls last. ``docs`` is not deduplicated. Items are deduplicated on id and text, so
    items with the same id but different texts are ranked separately. The result is empty if either
    input is empty.
    """
    spark = docs.sparkSession
    texts = ensure_parallelism(docs).select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    queries = items.select(F.col("item_id").cast("long"), text_or_empty().alias("text"))
    results = [create_summary_df(spark, [], RESULT_SCHEMA)]
    for batch in query_batches(
        queries.filter("text != ''"), F.octet_length("text"), batch_bytes
    ):
        index = spark.sparkContext.broadcast(ItemIndex.of(batch))
        with freeing_shuffles(spark):
            results.append(_rank_batch(texts, index, k))
        index.destroy()
    return union_all(results)


def extract_terms(text: bytes) -> list[bytes]:
    """Tokenize text into runs of ASCII alphanumeric and non-ASCII bytes, lowercasing A-Z."""
    return text.translate(_TERM_BYTES).split()


@dataclass(frozen=True)
class ItemIndex:
    """A batch of query items: the term-to-id mapping, plus each item's id and bag of terms."""

    numbers: Mapping[bytes, int]
    ids: list[int | None]
    bags: list[np.ndarray]

    @classmethod
    def of(cls, items: pa.Table) -> ItemIndex:
        term_ids: dict[bytes, int] = {}
        bags = []
        for text in iter_utf8_bytes(items["text"]):
            counts = Counter(
                term_ids.setdefault(term, len(term_ids)) for term in extract_terms(text)
            )
            bags.append(np.array(sorted(counts.items()), _POSTING))
        return cls(term_ids, items["item_id"].to_pylist(), bags)

    def restrict(self, text: bytes) -> tuple[int, bytes]:
        """Return the text's total term count and its encoded bag, restricted to query terms."""
        terms = extract_terms(text)
        term_ids = np.fromiter(
            map(self.numbers.get, terms, repeat(-1)), np.int32, len(terms)
        )
        matched_ids, counts = np.unique(term_ids[term_ids >= 0], return_counts=True)
        return (
            len(terms),
            np.column_stack([matched_ids, counts]).astype("<u4").tobytes(),
        )


def build_term_bags(texts: DataFrame, index: Broadcast[ItemIndex]) -> DataFrame:
    """Materialize ``(doc_id, n, bag)`` for each row whose total term count ``n`` is positive."""

    def encode_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            lengths, bags = zip(
                *map(index.value.restrict, iter_utf8_bytes(batch["text"]))
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n": lengths, "bag": bags}
            )

    return materialize(
        texts.mapInArrow(encode_bags, "doc_id LONG, n LONG, bag BINARY").filter("n > 0")
    )


def group_equivalent_bags(
    bags: DataFrame, n_docs: int, n_terms: int, k: int
) -> DataFrame:
    """Return ``(m, bag, members)`` per equivalence class; ``m`` is the length factor in percent.

    Rows are grouped by hash, with the bag itself in the key to guard against collisions. Members
    tie on every item, so only the ``k`` lowest ids can ever be returned, and each task shuffles at
    most that many rows per class.
    """
    relative_length = (
        f"(CAST(n AS DECIMAL(20)) * {B_PERCENT * n_docs}BD) DIV {max(n_terms, 1)}BD"
    )
    hashed = (
        bags.filter("length(bag) > 0")
        .withColumn("m", 100 - B_PERCENT + F.expr(relative_length))
        .withColumn("hash", F.xxhash64("m", "bag"))
    )
    group_keys = ["hash", "m", "bag"]
    top_members = get_top_k_per_group(
        hashed, group_keys, [F.asc_nulls_last("doc_id")], k
    )
    members = F.sort_array(F.collect_list(F.struct("rank", "doc_id")))["doc_id"]
    return top_members.groupBy(*group_keys).agg(members.alias("members")).drop("hash")


def _rank_batch(texts: DataFrame, index: Broadcast[ItemIndex], k: int) -> DataFrame:
    bags = build_term_bags(texts, index)
    n_docs, n_terms = bags.selectExpr("count(*)", "coalesce(sum(n), 0)").first()
    weights = _compute_idf_weights(bags, n_docs, len(index.value.numbers))
    top_classes = group_equivalent_bags(bags, n_docs, n_terms, k).mapInArrow(
        lambda batches: _select_top_classes(batches, index.value, weights, k),
        "item LONG, item_id LONG, score LONG, members ARRAY<LONG>",
    )
    members = top_classes.withColumn("doc_id", F.explode("members"))
    ranked = get_top_k_per_group(
        members, ["item"], [F.desc("score"), F.asc_nulls_last("doc_id")], k
    )
    result = materialize(ranked.select("item_id", "rank", "doc_id", "score"))
    release(bags)
    return result


def _compute_idf_weights(bags: DataFrame, n_docs: int, vocab_size: int) -> np.ndarray:
    """Compute the IDF of each query term in the batch, pre-aggregating before the shuffle."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches, "bag"):
            doc_freqs += np.bincount(
                _decode_postings(batch["bag"])["term"], minlength=vocab_size
            )
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "df": doc_freqs[doc_freqs > 0]}
        )

    totals = (
        bags.select("bag")
        .mapInArrow(count_doc_freqs, "term LONG, df LONG")
        .groupBy("term")
        .sum("df")
    )
    weights = np.zeros(vocab_size, np.int64)
    for term, doc_freq in zip(*totals.toArrow().to_pydict().values()):
        weights[term] = math.floor(
            WEIGHT_SCALE * math.log((2 * n_docs + 2) / (2 * doc_freq + 1))
        )
    return weights


def _select_top_classes(
    batches: Iterable[pa.RecordBatch], index: ItemIndex, weights: np.ndarray, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each slice's top ``k`` classes per item, pruning by the score cutoff of earlier slices.

    Classes are never empty, so a class ranked below ``k`` others by score and minimum document id
    cannot contribute a top-k document.
    """
    thresholds = np.ones(len(index.bags), np.int64)
    item_ids = pa.array(index.ids, pa.int64())
    for classes in slice_batches(batches, "bag"):
        min_doc_ids = (
            pc.list_element(classes["members"], 0).fill_null(MAX_DOC_ID).to_numpy()
        )
        results = []
        for item, scores in enumerate(_score_classes(classes, index, weights)):
            candidates = np.flatnonzero(scores >= thresholds[item])
            top_k = candidates[
                np.lexsort((min_doc_ids[candidates], -scores[candidates]))[:k]
            ]
            if len(top_k) == k:
                thresholds[item] = scores[top_k[-1]]
            results.append(np.stack([np.full(len(top_k), item), scores[top_k], top_k]))
        items, scores, rows = np.hstack(results)
        columns = [items, item_ids.take(items), scores, classes["members"].take(rows)]
        yield pa.record_batch(columns, names=["item", "item_id", "score", "members"])


def _score_classes(
    classes: pa.RecordBatch, index: ItemIndex, weights: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the scores of all classes for each item, using an inverted index of their postings."""
    postings = _decode_postings(classes["bag"])
    sizes = pc.binary_length(classes["bag"]).to_numpy()
    order = np.argsort(postings["term"], kind="stable")
    class_ids = np.repeat(np.arange(len(classes)), sizes // _POSTING.itemsize)[order]
    tf = 1_000 * postings["tf"][order].astype(np.int64)
    saturated_tf = (
        SHARE_SCALE * tf // (tf + K1_TENTHS * classes["m"].to_numpy()[class_ids])
    )
    posting_counts = np.bincount(postings["term"], minlength=len(weights))
    starts = np.cumsum(posting_counts) - posting_counts
    for bag in index.bags:
        terms = bag["term"]
        scores = np.zeros(len(classes), np.int64)
        positions = spread(starts[terms], posting_counts[terms])
        query_weights = np.repeat(weights[terms] * bag["tf"], posting_counts[terms])
        np.add.at(scores, class_ids[positions], query_weights * saturated_tf[positions])
        yield scores


def _decode_postings(bags: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(iter_utf8_bytes(bags)), _POSTING)
