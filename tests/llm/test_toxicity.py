"""Toxicity classifier tests. The insults are nonsense words inserted into synthetic text."""

import math
import random
import re
import string

import pytest
import xxhash
import zstandard

from halfstar.llm import compression
from halfstar.llm.compression import Dictionaries, plain
from halfstar.llm.toxicity import (
    SampleLimits,
    drop_toxic,
    fit_and_drop,
    fit_and_score,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    random_text,
    with_clashing_columns,
    words,
)
from tests.support import assert_rows, create_df

LABELS_SCHEMA = "doc_id LONG, toxic INT"
INSULTS = ["grok", "snarfle", "blorting", "blorted", "blorter", "Quaggish"]


def random_toxic_text(rng, length):
    tokens = words(rng, length)
    for _ in range(rng.randint(1, 3)):
        tokens.insert(
            rng.randrange(length), rng.choice(INSULTS) + rng.choice(["", "!", ","])
        )
    return " ".join(tokens)


def sample(rng, count):
    return [
        (i, random_toxic_text(rng, 80) if i % 5 == 0 else random_text(rng, 80))
        for i in range(count)
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(1)
    docs_df = with_clashing_columns(
        create_documents_df(spark, [*sample(rng, 500), *edge_case_rows(rng)])
    )
    labels = [(i, int(i % 5 == 0)) for i in range(500)]
    labels += [
        (None, 1),
        (3, None),
        (5, 0),
        (1_000, 0),
        (1_001, 0),
        (1_010, 0),
        (9_999, 1),
    ]
    return fit_toxicity(docs_df, create_df(spark, labels, LABELS_SCHEMA))


def test_classifies_unseen_documents_accurately(spark, classifier):
    unseen_df = create_documents_df(spark, sample(random.Random(2), 500))
    scores = dict(score_toxicity(unseen_df, classifier).collect())
    assert all(0 <= score <= 1 for score in scores.values())
    assert sum((score >= 0.3) == (i % 5 == 0) for i, score in scores.items()) >= 495


def test_detects_single_insult_at_end_of_long_text(classifier):
    text = random_text(random.Random(3), 200_000)
    clean_score, insult_score, variant_score, substring_score = classifier.scores(
        (text + suffix).encode()
        for suffix in ["", " SNARFLE", " blortish", " basnarfle"]
    )
    assert min(insult_score, variant_score) >= 0.3 > max(clean_score, substring_score)


def test_drop_toxic_preserves_edge_case_rows_and_columns(spark, classifier):
    rng = random.Random(4)
    rows = edge_case_rows(rng)
    docs_df = with_clashing_columns(
        create_documents_df(spark, [*rows, *[(None, random_toxic_text(rng, 30))] * 2])
    )
    clean_df = drop_toxic(docs_df, classifier)
    assert clean_df.columns == docs_df.columns
    assert_rows(clean_df.select("doc_id", "text"), rows)


def test_does_not_overfit_to_benign_text_in_toxic_near_duplicates():
    rng = random.Random(5)
    shared_text = random_text(rng, 200)
    toxic_texts = [
        plain(f"{shared_text} {random_toxic_text(rng, 5)}".encode()) for _ in range(40)
    ]
    dictionaries = Dictionaries.train(
        toxic_texts, [plain(random_text(rng, 200).encode()) for _ in range(200)]
    )
    benign_gain, insult_gain = dictionaries.gains(
        [plain(shared_text.encode()), b"snarfle "]
    )
    assert 2 * benign_gain < insult_gain


def test_calibration_uses_all_labels_not_just_training_sample(spark_without_broadcasts):
    spark = spark_without_broadcasts
    rng = random.Random(6)
    rows = sample(rng, 1_000)
    labels = [(i, int(i % 5 == 0 or i % 50 == 1)) for i, _ in rows]
    duplicates = [(2_000 + i, rows[2][1]) for i in range(500)]
    labels += [(i, 0) for i, _ in duplicates]
    docs_df = with_clashing_columns(
        create_documents_df(spark, rows + duplicates + edge_case_rows(rng, 5_000))
    )
    fit_args = docs_df, create_df(spark, labels, LABELS_SCHEMA), SampleLimits(100, 200)
    model = fit_toxicity(*fit_args)
    # 20 of the 800 distinct texts without an insult are labelled toxic.
    assert model.scores([b""])[0] == pytest.approx(20 / 800, abs=0.002)
    assert model.scores([b"grok snarfle"])[0] > 0.9
    assert_rows(fit_and_score(*fit_args), score_toxicity(docs_df, model).collect())
    assert_rows(fit_and_drop(*fit_args), drop_toxic(docs_df, model).collect())


def reference_gain(dictionaries, text):
    """Encode the text byte by byte and compare each window's compressed size with and without the toxic dictionary."""
    encoded, code, position = b"", 0, 0
    for byte in re.sub(
        f"[{re.escape(string.punctuation)}\\s]", " ", f"{text.lower()} "
    ).encode():
        code = (code + int(compression._CODES[position % 16, byte])) % 2**16
        position = position + 1
        encoded += code.to_bytes(2, "little")
        if byte == ord(" "):
            code = position = 0
    padding = bytes(len(dictionaries.toxic))
    compressors = [
        compression._build_compressor(d + dictionaries.ordinary)
        for d in (padding, dictionaries.toxic)
    ]
    window_gains = []
    for start in range(0, len(encoded), 2 * 224):
        window = encoded[start : start + 2 * 256] + bytes(64)
        baseline_size, toxic_size = (
            len(compressor.compress(window)) for compressor in compressors
        )
        window_gains.append(max(baseline_size - toxic_size, 0))
    return round(math.sqrt(sum(gain**2 for gain in sorted(window_gains)[-4:])))


def reference_isotonic_fit(labelled_gains):
    """Fit an isotonic regression to ``(gain, label)`` pairs using the min-max formula over all intervals."""
    labelled_gains = [
        *labelled_gains,
        (0, sum(label for _, label in labelled_gains) / len(labelled_gains)),
    ]
    gains = sorted({gain for gain, _ in labelled_gains})

    def compute_toxic_rate(low, high):
        labels = [label for gain, label in labelled_gains if low <= gain <= high]
        return sum(labels) / len(labels)

    return {
        gain: max(
            min(compute_toxic_rate(low, high) for high in gains[i:])
            for low in gains[: i + 1]
        )
        for i, gain in enumerate(gains)
    }


def test_scores_match_reference(spark):
    rows = sample(random.Random(7), 300)
    is_toxic = {text: i % 5 == 0 and i % 40 != 0 or i % 50 == 1 for i, text in rows}
    hashes = {
        t: int.from_bytes(xxhash.xxh64(t, seed=42).digest(), signed=True)
        for t in is_toxic
    }
    sorted_texts = sorted(is_toxic, key=hashes.get)
    class_samples = [t for t in sorted_texts if is_toxic[t]][:40], [
        t for t in sorted_texts if not is_toxic[t]
    ][:150]

    def train_excluding_fold(fold):
        training_sets = (
            [plain(t.encode()) for t in texts if hashes[t] % 3 != fold]
            for texts in class_samples
        )
        return Dictionaries.train(*training_sets)

    full_model = train_excluding_fold(None)
    fold_models = [train_excluding_fold(fold) for fold in range(3)]
    holdout_models = {
        text: fold_models[hashes[text] % 3] for texts in class_samples for text in texts
    }
    probs = reference_isotonic_fit(
        [
            (reference_gain(holdout_models.get(t, full_model), t), is_toxic[t])
            for t in is_toxic
        ]
    )
    labels_df = create_df(
        spark, [(i, int(is_toxic[text])) for i, text in rows], LABELS_SCHEMA
    )
    scores = dict(
        fit_and_score(
            create_documents_df(spark, rows), labels_df, SampleLimits(40, 150)
        ).collect()
    )
    expected = {
        i: probs[gain]
        for i, text in rows
        if (gain := reference_gain(full_model, text)) in probs
    }
    assert len(expected) > 280 and len(set(expected.values())) > 1
    assert {i: scores[i] for i in expected} == pytest.approx(expected)
    assert zstandard.ZstdCompressionDict(
        full_model.toxic
    ).dict_id(), "zstandard didn't train it"


def test_only_the_sample_is_shuffled_and_no_text_is_collected(
    spark_without_broadcasts, traffic
):
    spark = spark_without_broadcasts
    rng = random.Random(8)
    rows = [
        (i, f"{text} {rng.randbytes(5_000).hex()}") for i, text in sample(rng, 1_000)
    ]
    labels_df = create_df(spark, [(i, int(i % 5 == 0)) for i, _ in rows], LABELS_SCHEMA)
    docs_df = create_documents_df(spark, rows)
    sample_size = 40
    text_bytes = len(rows[0][1])
    with traffic() as metrics:
        fit_and_drop(docs_df, labels_df, SampleLimits(20, 20)).write.format(
            "noop"
        ).mode("append").save()
    # The sample is shuffled once for deduplication and once for each of the four training runs.
    assert metrics.shuffled < 6 * sample_size * text_bytes
    assert metrics.largest_result < sample_size * text_bytes / 2


@pytest.mark.parametrize("labels, score", [([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0)])
def test_score_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, score):
    docs_df = create_documents_df(spark, [(1, "some text"), (2, None)])
    model = fit_toxicity(docs_df, create_df(spark, labels, LABELS_SCHEMA))
    assert_rows(score_toxicity(docs_df, model), [(1, score), (2, score)])


def test_empty_input(spark):
    docs_df = create_documents_df(spark, [])
    assert drop_toxic(
        docs_df, fit_toxicity(docs_df, create_df(spark, [(1, 1)], LABELS_SCHEMA))
    ).isEmpty()
    assert fit_and_score(docs_df, create_df(spark, [], LABELS_SCHEMA)).isEmpty()
