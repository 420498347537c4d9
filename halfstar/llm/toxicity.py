"""Score and filter documents with a toxicity classifier trained on labelled documents.

Only keys, sizes and compression gains are joined to the labels, which avoids shuffling the texts. A
bounded sample is sent to the few tasks that train the dictionaries, and no text reaches the driver.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.llm.batches import iter_utf8_bytes
from halfstar.llm.compression import CompressionClassifier, Dictionaries, plain
from halfstar.llm.rows import DOC_KEY, pack_with_doc_key, text_or_empty
from halfstar.operators.joins import lookup
from halfstar.operators.partitioning import fits_broadcast, ensure_parallelism
from halfstar.sources.scratch import materialize, release, scratch_scope
from halfstar.sources.tables import create_summary_df

TOXICITY_THRESHOLD = 0.3

CLASSES = (True, False)

# Folds are assigned by text hash so that duplicates end up in the same fold.
CALIBRATION_FOLDS = 3
NO_FOLD = -1

# Output of a training task: its dictionaries and the held-out fold's gains, by class.
_FOLD_RESULT_SCHEMA = pa.schema(
    {
        "left_out": pa.int32(),
        "ordinary": pa.binary(),
        "toxic": pa.binary(),
        "gains": pa.list_(pa.list_(pa.int64())),
    }
)


class SampleLimits(NamedTuple):
    """Maximum number of texts and bytes per class used to train the dictionaries."""

    toxic: int = 1_000
    ordinary: int = 3_000
    bytes_per_class: int = 12 * 1024 * 1024


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> CompressionClassifier:
    """Fit a classifier on the documents labelled by ``(doc_id, toxic)``. Duplicate texts count once.

    The dictionaries are trained on a deterministic random sample of whole texts, bounded by
    ``limits``. The thresholds are calibrated on all labelled texts, each evaluated with dictionaries
    trained without that text or its duplicates.

    Labels containing nulls are ignored, and an id with conflicting labels is treated as toxic. If
    either class has no examples, every score is the fraction of labelled texts that are toxic, or 0
    if either table is empty. Other columns are ignored.
    """
    with scratch_scope():
        keyed_docs, deduped_labels = pack_with_doc_key(
            ensure_parallelism(docs)
        ), _deduplicate_labels(labels)
        if fits_broadcast(deduped_labels):
            keyed_docs = keyed_docs.join(F.broadcast(deduped_labels), "doc", "semi")
        return _fit(keyed_docs, deduped_labels, limits)[0]


def fit_and_score(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> DataFrame:
    """Fit and score ``docs``, equivalent to :func:`fit_toxicity` then :func:`score_toxicity`.

    Calibration and scoring share a single compression pass.
    """
    return _fit_and_score_rows(docs, labels, limits, "row.doc_id").select(
        "doc_id", "score"
    )


def fit_and_drop(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Fit and filter ``docs``, equivalent to :func:`fit_toxicity` then :func:`drop_toxic`.

    Rows are materialized with their gains, so each is compressed once and none is shuffled.
    """
    scored = _fit_and_score_rows(docs, labels, limits, "row")
    return scored.where(F.col("score") < threshold).select("row.*")


def toxicity_probability(classifier: CompressionClassifier, text: Column) -> Column:
    """Return the probability, from 0 to 1, that a text is toxic.

    The score depends only on the full, untruncated text. Null and empty texts get the lowest score.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(classifier.scores(iter_utf8_bytes(texts)))

    return F.arrow_udf(score_batch, "double")(text)


def score_toxicity(docs: DataFrame, classifier: CompressionClassifier) -> DataFrame:
    """Return ``(doc_id, score)`` with the :func:`toxicity_probability` of every row.

    Rows with null or duplicate ids are also scored. Other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    return ensure_parallelism(docs).select(
        "doc_id", toxicity_probability(classifier, text_or_empty()).alias("score")
    )


def drop_toxic(
    docs: DataFrame,
    classifier: CompressionClassifier,
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Keep rows whose :func:`toxicity_probability` is below ``threshold``, preserving all columns."""
    return ensure_parallelism(docs).where(
        toxicity_probability(classifier, text_or_empty()) < threshold
    )


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    any_toxic = F.max(F.col("toxic").cast("boolean")).alias("toxic")
    by_id = labels.groupBy(F.col("doc_id").cast("long").alias("doc"))
    return materialize(by_id.agg(any_toxic).dropna())


def _join_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    return lookup(df, labels, "doc").dropna(subset="toxic")


def _fit_and_score_rows(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits, passthrough_col: str
) -> DataFrame:
    deduped_labels = _deduplicate_labels(labels)
    classifier, doc_gains = _fit(
        pack_with_doc_key(ensure_parallelism(docs)),
        deduped_labels,
        limits,
        passthrough_col,
    )
    release(deduped_labels)
    max_threshold = int(classifier.thresholds[-1])
    probabilities = F.lit(classifier.chances_at(range(max_threshold + 1)))
    return doc_gains.withColumn(
        "score", probabilities[F.least("gain", F.lit(max_threshold))]
    )


def _fit(
    keyed_docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits,
    *passthrough_cols: str,
) -> tuple[CompressionClassifier, DataFrame]:
    """Return the fitted classifier and materialized ``(doc, digest, *passthrough_cols, gain)`` rows.

    Distinct labelled texts are counted by class and gain, which is bounded by the window size. To
    avoid leakage, texts in the training sample use their out-of-fold gains from cross-validation.
    """
    text = text_or_empty("row.text")
    sample_keys = _sample_training_docs(
        keyed_docs.select(*DOC_KEY, F.octet_length(text).alias("bytes")), labels, limits
    )
    examples = keyed_docs.select(*DOC_KEY, text.alias("text")).join(
        F.broadcast(sample_keys), list(DOC_KEY)
    )
    dictionaries, gain_counts = _train_and_cross_validate(
        examples.drop("doc").distinct()
    )

    def compute_gains(texts: pa.Array) -> pa.Array:
        return pa.array(dictionaries.gains(map(plain, iter_utf8_bytes(texts))))

    gain_col = F.arrow_udf(compute_gains, "long")(text)
    doc_gains = materialize(
        keyed_docs.select(*DOC_KEY, *passthrough_cols, gain_col.alias("gain"))
    )
    unsampled = doc_gains.select(*DOC_KEY, "gain").join(
        F.broadcast(sample_keys), "digest", "anti"
    )
    held_out = _join_labels(unsampled, labels).drop("doc").distinct()
    for is_toxic, gain, n in held_out.groupBy("toxic", "gain").count().collect():
        gain_counts[is_toxic][gain] += n
    return (
        CompressionClassifier.calibrated(
            dictionaries, gain_counts[True], gain_counts[False]
        ),
        doc_gains,
    )


def _sample_training_docs(
    doc_sizes: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Sample distinct labelled texts by lowest hash, within ``limits``, as ``(doc, digest, toxic)``."""
    by_text = _join_labels(doc_sizes, labels).groupBy("digest", "toxic", "bytes")
    candidates = materialize(by_text.agg(F.min("doc").alias("doc")))
    sampled_rows = []
    for is_toxic, max_texts in zip(CLASSES, (limits.toxic, limits.ordinary)):
        remaining_bytes = limits.bytes_per_class
        for row in (
            candidates.where(F.col("toxic") == is_toxic)
            .orderBy("digest")
            .take(max_texts)
        ):
            if row.bytes <= remaining_bytes:
                remaining_bytes -= row.bytes
                sampled_rows.append((row.doc, row.digest, is_toxic))
    release(candidates)
    return create_summary_df(
        doc_sizes.sparkSession, sampled_rows, "doc LONG, digest LONG, toxic BOOLEAN"
    )


def _train_and_cross_validate(
    examples: DataFrame,
) -> tuple[Dictionaries, dict[bool, Counter[int]]]:
    """Train on the full sample and, in parallel, cross-validate to count out-of-fold gains."""

    def train_fold(rows: pa.Table) -> pa.Table:
        held_out_fold = rows["left_out"][0].as_py()
        train_texts, held_out_texts = (
            {is_toxic: [] for is_toxic in CLASSES} for _ in range(2)
        )
        rows = rows.sort_by("digest")
        labels = zip(rows["digest"].to_pylist(), rows["toxic"].to_pylist())
        for (digest, is_toxic), text in zip(labels, iter_utf8_bytes(rows["text"])):
            (
                held_out_texts
                if digest % CALIBRATION_FOLDS == held_out_fold
                else train_texts
            )[is_toxic].append(plain(text))
        fold_dictionaries = Dictionaries.train(*train_texts.values())
        gains = [
            fold_dictionaries.gains(texts).tolist() for texts in held_out_texts.values()
        ]
        return pa.table(
            [
                [held_out_fold],
                [fold_dictionaries.ordinary],
                [fold_dictionaries.toxic],
                [gains],
            ],
            schema=_FOLD_RESULT_SCHEMA,
        )

    held_out_fold = F.explode(F.lit([NO_FOLD, *range(CALIBRATION_FOLDS)]))
    by_fold = examples.withColumn("left_out", held_out_fold).groupBy("left_out")
    dictionaries = Dictionaries(b"", b"")
    gain_counts = {is_toxic: Counter() for is_toxic in CLASSES}
    for result in by_fold.applyInArrow(
        train_fold, from_arrow_schema(_FOLD_RESULT_SCHEMA)
    ).collect():
        if result.left_out == NO_FOLD:
            dictionaries = Dictionaries(result.ordinary, result.toxic)
        for is_toxic, gains in zip(CLASSES, result.gains):
            gain_counts[is_toxic].update(gains)
    return dictionaries, gain_counts
