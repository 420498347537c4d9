"""Corpus queries: each applies an operator to a full table, given a session and data directory."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.codes import encode_vectors, train_quantizer
from halfstar.llm.contamination import find_contamination
from halfstar.llm.extraction import extract_main_text
from halfstar.llm.lexical import rank_documents
from halfstar.llm.lines import deduplicate_lines
from halfstar.llm.search import quantize, find_top_matches
from halfstar.llm.simhash import find_near_duplicate_groups
from halfstar.llm.substrings import remove_repeated_substrings
from halfstar.llm.tokens import encode_documents
from halfstar.llm.toxicity import TOXICITY_THRESHOLD, fit_and_score
from halfstar.llm.urls import (
    UNWANTED_WORDS,
    classify_urls,
    create_rules_df,
    site_rule,
    word_rule,
)
from halfstar.llm.vocabulary import Vocabulary
from halfstar.operators.joins import Lookup, join_lookups
from halfstar.sources.scratch import materialize

SITE_RULES = (
    site_rule("allow", "org"),
    site_rule("block", "example.org", "/es/"),
    site_rule("block", "example.org", "/en/1"),
    site_rule("allow", "com", "/fr/"),
    site_rule("block", "com", "/de/"),
)

QUANTIZATION_SCALE = 256
QUERY_ID_STEP = 50
MATCHES_PER_QUERY = 5

DOCUMENTS_PER_ITEM = 10

CODING_SCALE = 4_096

# Hold out a quarter of the labels from training to evaluate the classifier.
HOLDOUT_PREDICATE = "coalesce(crc32(CAST(doc_id AS STRING)) % 4 = 2, false)"

VOCABULARY_FILE = "word_bpe_49k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the lowest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each URL by its longest matching site ``rule``, or else by an ``unwanted_word``."""
    rules = create_rules_df(spark, [*SITE_RULES, *map(word_rule, UNWANTED_WORDS)])
    classified = classify_urls(read_corpus_table(spark, data_dir, "pages"), rules)
    rule = F.col("rule")
    is_word_rule = rule.isin(UNWANTED_WORDS)
    return classified.withColumns(
        {
            "unwanted_word": F.when(is_word_rule, rule),
            "rule": F.when(~is_word_rule, rule),
        }
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbors of every fiftieth embedding, by inner product."""
    vector = quantize(F.col("embedding"), QUANTIZATION_SCALE).alias("vector")
    vectors = read_corpus_table(spark, data_dir, "embeddings").select("vec_id", vector)
    queries = vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    return find_top_matches(queries, vectors, MATCHES_PER_QUERY)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen line sequences from each document and count the removed lines."""
    return deduplicate_lines(read_corpus_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return fit_and_score(docs, read_training_labels(spark, data_dir)).select(
        "doc_id",
        F.expr(HOLDOUT_PREDICATE).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different values."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items)


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate byte count and a digest of the remaining bytes."""
    return remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(spans) AS LONG) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return tokenize_documents(read_corpus_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, ranked by BM25."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return rank_documents(docs, items, DOCUMENTS_PER_ITEM)


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's code, quantization error, per-label error and codebook digest."""
    vector = quantize(F.col("embedding"), CODING_SCALE).alias("vector")
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", "label", vector
    )
    quantizer = train_quantizer(vectors)
    encoded = materialize(encode_vectors(vectors, quantizer, keep=["label"]))
    total_error = F.when(F.count("error") == F.count("*"), F.try_sum("error")).alias(
        "label_error"
    )
    label_errors = Lookup(
        materialize(encoded.groupBy("label").agg(total_error)), ["label"], True
    )
    codebooks_csv = ",".join(map(str, quantizer.entries.flat))
    return join_lookups(encoded, [label_errors]).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(codebooks_csv.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table, excluding the holdout set."""
    return read_corpus_table(spark, data_dir, "labels").filter(
        f"NOT {HOLDOUT_PREDICATE}"
    )


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Tokenize documents with the standard vocabulary.

    Returns ``(doc_id, n_tokens, ids_sha256, decoded_sha256, ids)``.
    """
    return encode_documents(
        docs, Vocabulary.load(VOCABULARY_FILE), decoded=True
    ).selectExpr(
        "doc_id",
        "CAST(size(ids) AS LONG) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "ids",
    )
