import random
from itertools import count
from statistics import fmean, pstdev

import pytest
import xxhash
from pyspark.sql import functions as F

from halfstar.llm.minhash import MinHash, fingerprint_documents
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    random_text,
    with_clashing_columns,
    words,
)
from tests.support import assert_rows, create_df, get_query_plan

SPLITMIX_GAMMA = 0x9E3779B97F4A7C15


def mix64(value):
    value = (value + SPLITMIX_GAMMA) % 2**64
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31


def shingles(text, width=5):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def jaccard(text_a, text_b):
    return len(shingles(text_a) & shingles(text_b)) / len(
        shingles(text_a) | shingles(text_b)
    )


def reference_fingerprint(text, minhash=MinHash()):
    """Compute a one-permutation MinHash, densifying each empty bin by probing for a non-empty one."""
    min_by_bin, packed = {}, 0
    for shingle in shingles(text, minhash.shingle_words):
        hashes = map(xxhash.xxh3_64_intdigest, shingle[::-1])
        digest = mix64(
            sum(word_hash * SPLITMIX_GAMMA**i for i, word_hash in enumerate(hashes))
        )
        min_by_bin[digest % minhash.bins] = min(
            digest, min_by_bin.get(digest % minhash.bins, digest)
        )
    for bin_index in range(minhash.bins if min_by_bin else 0):
        probes = (
            mix64(bin_index + n * minhash.bins) % minhash.bins if n else bin_index
            for n in count()
        )
        value = min_by_bin[next(probe for probe in probes if probe in min_by_bin)]
        packed = packed << minhash.bits | mix64(value + bin_index) % 2**minhash.bits
    return packed.to_bytes(minhash.bins * minhash.bits // 8, "big")


def likeness(text_a, text_b, minhash=MinHash()):
    return minhash.estimate(
        minhash.of_text(text_a.encode()), minhash.of_text(text_b.encode())
    )[0]


@pytest.mark.parametrize("kind", [MinHash(), MinHash(shingle_words=2, bins=40, bits=3)])
def test_fingerprints_match_reference(spark, kind):
    rng = random.Random(1)
    rows = [
        (n, random_text(rng, n)) for n in (1, 4, 5, 6, 30, 300, 3_000)
    ] + edge_case_rows(rng)
    result_df = fingerprint_documents(
        with_clashing_columns(create_documents_df(spark, rows)), kind
    )
    assert_rows(
        result_df, [(*row, reference_fingerprint(row[1], kind)) for row in rows]
    )
    assert "Exchange" not in get_query_plan(result_df)


@pytest.mark.parametrize("bits", [1, 4])
@pytest.mark.parametrize("length", [16, 80, 2_000])
def test_jaccard_estimate_is_unbiased_regardless_of_empty_bins(length, bits):
    rng = random.Random(length)
    minhash = MinHash(bits=bits)
    errors = []
    for _ in range(200):
        shared_words = words(rng, length * 3 // 4)
        text_a, text_b = (
            " ".join(shared_words + words(rng, length // 4)) for _ in range(2)
        )
        errors.append(likeness(text_a, text_b, minhash) - jaccard(text_a, text_b))
    assert abs(fmean(errors)) < 0.012 and pstdev(errors) < (
        0.065 if bits == 1 else 0.04
    )


def test_unrelated_single_shingle_texts_have_low_similarity():
    assert max(likeness(f"word {i}", f"other {i}") for i in range(300)) < 0.1


def test_similarity_of_equal_empty_and_null_fingerprints(spark):
    minhash = MinHash()
    base, reformatted, empty = map(
        minhash.of_text, [b"a b c d e f", b"A  b c\nd e F ", b""]
    )
    pairs = [
        (base, reformatted),
        (None, base),
        (empty, empty),
        (base, None),
        (base, empty),
    ]
    result_df = create_df(spark, pairs, "a BINARY, b BINARY").select(
        minhash.likeness(F.col("a"), F.col("b"))
    )
    assert [row[0] for row in result_df.collect()] == [
        1,
        None,
        1,
        None,
        pytest.approx(0, abs=0.06),
    ]


@pytest.mark.parametrize("wrong", [{"bins": 12}, {"bits": 9}, {"shingle_words": 0}])
def test_rejects_invalid_parameters(wrong):
    with pytest.raises(ValueError):
        MinHash(**wrong)


def test_empty_input(spark):
    assert fingerprint_documents(create_documents_df(spark, [])).isEmpty()
