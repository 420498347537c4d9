"""Pipeline that turns raw documents into token ids for training.

Each stage consumes the full output of the previous one. All stages except the last preserve the
input columns. Every stage processes texts of any length without truncation, accepts null and
duplicate ids, and returns an empty DataFrame for empty input. Duplicate rows are treated
identically, except that near-deduplication keeps only one. Deduplication keeps the lowest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.contamination import drop_contaminated
from halfstar.llm.lines import drop_repeated_lines
from halfstar.llm.queries import (
    read_corpus_table,
    tokenize_documents,
    read_training_labels,
)
from halfstar.llm.simhash import drop_near_duplicates
from halfstar.llm.toxicity import fit_and_drop
from halfstar.sources.scratch import create_scratch_folder, scratch_scope


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a classifier fit on the ``sf_dir`` labels. Null text counts as empty."""
    return fit_and_drop(docs, read_training_labels(spark, sf_dir))


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line sequences, drop documents left blank, and update ``n_chars``.

    The first occurrence of each sequence is kept. Null and empty texts pass through unchanged.
    """
    deduped_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row of each group of near duplicates. Null and blank texts form one group."""
    return drop_near_duplicates(docs)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count, and digests of the ids and decoded text.

    A null or empty text produces no token ids.
    """
    return tokenize_documents(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("simhash_near_dedup", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark_items),
    ("bpe_encoding", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output as Parquet.

    Once a stage's output is written, its intermediate tables and its input are released.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = create_scratch_folder(spark, name)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet((stage_dir / "rows").path)
        if previous_dir is not None:
            previous_dir.remove()
        docs = spark.read.parquet((stage_dir / "rows").path)
        previous_dir = stage_dir
    return docs
