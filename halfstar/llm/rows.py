"""Helpers for building document keys and joining per-document results back to input rows.

A document is identified by its id and text. Rows that match on both are the same document and get
the same result, while rows that only share an id are different documents. Documents are ordered by
id (nulls last), then by text hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.operators.joins import lookup
from halfstar.operators.partitioning import estimate_size_bytes
from halfstar.sources.scratch import materialize

DOC_KEY = ("doc", "digest")
MAX_DOC_ID = 2**63 - 1

# Together, these limits cap the broadcast hash table at about 100 MB.
MAX_BROADCAST_KEYS = 1_000_000
MAX_BROADCAST_BYTES = 16 * 1024 * 1024


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def pack_with_doc_key(docs: DataFrame) -> DataFrame:
    """Return ``(doc, digest, row)``: the document key and the original row as a struct.

    Intermediate columns are added outside the struct, so they cannot collide with input columns.
    """
    return docs.select(*_doc_key_columns(), F.struct("*").alias("row"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return ``(doc, digest, text)`` for each row, treating null text as empty."""
    return docs.select(*_doc_key_columns(), text_or_empty().alias("text"))


def first_occurrence(*columns: str) -> Column:
    """Return an aggregate expression for a group's minimum ``(doc, digest, *columns)``."""
    return F.min(F.struct(*DOC_KEY, *columns)).alias("first")


def flag_matching_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Add a ``listed`` flag for whether each row has a match in ``keys`` on all key columns.

    The keys are materialized to check their size, and broadcast if small enough, to avoid
    shuffling wide rows.
    """
    distinct_keys = materialize(keys.distinct())
    flagged_keys = distinct_keys.withColumn("listed", F.lit(True))
    if (
        estimate_size_bytes(distinct_keys) <= MAX_BROADCAST_BYTES
        and distinct_keys.count() <= MAX_BROADCAST_KEYS
    ):
        joined = rows.join(F.broadcast(flagged_keys), keys.columns, "left")
    else:
        joined = lookup(rows, flagged_keys, *keys.columns)
    return joined.withColumn("listed", F.col("listed").isNotNull())


def join_index_entries(rows: DataFrame, index: DataFrame, key: str) -> DataFrame:
    """Inner join ``rows`` to the materialized ``index`` on ``key``.

    Entries remain separate rows, so a key may have any number of them. Hot keys in ``rows`` are
    salted.
    """
    joined = lookup(rows, index.withColumn("fetched", F.lit(True)), key)
    return joined.filter("fetched").drop("fetched")


def _doc_key_columns() -> list[Column]:
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID))
    return [doc_id.alias("doc"), F.xxhash64(text_or_empty()).alias("digest")]
