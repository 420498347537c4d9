"""Encode documents as token ids and decode token ids back into text."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import slice_batches, iter_utf8_bytes
from halfstar.llm.rows import text_or_empty
from halfstar.llm.vocabulary import Vocabulary
from halfstar.operators.partitioning import ensure_parallelism


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, decoded: bool = False
) -> DataFrame:
    """Encode each ``(doc_id, text)`` row as ``(doc_id, ids)``, optionally adding the ``decoded`` text.

    Texts are encoded in full, without truncation or padding, and null or empty text yields no token
    ids. Rows are processed independently, so ``doc_id`` may be null or duplicated. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            ids = vocabulary.encode(
                text.decode(errors="replace") for text in iter_utf8_bytes(batch["text"])
            )
            extra_cols = {"decoded": vocabulary.decode(ids)} if decoded else {}
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids, **extra_cols})

    texts = ensure_parallelism(docs).select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(
        encode_batches, "doc_id LONG, ids ARRAY<INT>" + ", decoded STRING" * decoded
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each ``(doc_id, ids)`` row into ``(doc_id, text)``.

    Null and unknown token ids are skipped, and a null array decodes to an empty string. If the
    vocabulary has no decoder, the raw tokens are joined with spaces.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids"):
            texts = vocabulary.decode(batch["ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    token_ids = encoded.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    return token_ids.mapInArrow(decode_batches, "doc_id LONG, text STRING")
