import random

import numpy as np
import pytest

from halfstar.llm.parsing import WINDOWS_PER_BATCH, PhraseParser
from halfstar.llm.substrings import remove_repeated_substrings
from tests.llm.corpus import (
    create_documents_df,
    deduplicate_and_sort,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)


def reference_removal(rows, window_size):
    """Remove repeated substrings by brute force, tracking every byte window seen in a set."""
    seen, results = set(), {}
    for doc_id, text in deduplicate_and_sort(rows):
        data = (text or "").encode()
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                duplicate_mask[start : start + window_size] = True
            seen.add(data[start : start + window_size])
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        deduplicated = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        results[doc_id, text] = (
            len(data),
            list(zip(boundaries[::2], boundaries[1::2])),
            deduplicated,
        )
    return sorted(((row[0], *results[row]) for row in rows), key=repr)


def run_removal(docs_df, *args):
    results = remove_repeated_substrings(docs_df, *args).collect()
    rows = [
        (i, n, list(map(tuple, spans)), bytes(deduplicated))
        for i, n, spans, deduplicated in results
    ]
    return sorted(rows, key=repr)


def test_substrings_near_minimum_length_match_reference(spark):
    rng = random.Random(1)
    source = random_text(rng, 12_000)
    rows = [
        (50, source),
        (51, "é" * 400),
        (52, "abc" * 34),
        (53, "abc" * 35),
        *edge_case_rows(rng),
    ]
    for doc_id, size in enumerate(range(70, 170)):
        start = rng.choice(
            [rng.randrange(len(source)), WINDOWS_PER_BATCH - 1_300 - size]
        )
        rows.append(
            (doc_id, f"{random_text(rng, doc_id % 7)}#{source[start : start + size]}")
        )
    assert run_removal(
        with_clashing_columns(create_documents_df(spark, rows))
    ) == reference_removal(rows, 100)


@pytest.mark.parametrize("phrases_per_shard", [50_000, 40])
def test_overlapping_repeats_in_small_alphabet_match_reference(
    spark_without_broadcasts, phrases_per_shard
):
    rng = random.Random(2)
    rows = [
        (i, "".join(rng.choices("aab\0", k=rng.randint(0, 120)))) for i in range(150)
    ]
    docs_df = create_documents_df(spark_without_broadcasts, rows)
    assert run_removal(docs_df, 11, phrases_per_shard) == reference_removal(rows, 11)


def test_phrases_cover_each_window_once_and_end_with_their_trigger():
    text = random_text(random.Random(3), 20_000).encode()
    starts, window_counts, sizes, triggers = PhraseParser.create(100, 34).phrases(text)
    assert [0, *(starts + window_counts)] == [*starts, len(text) - 99]
    assert (sizes - window_counts + 1).min() >= 34 and sizes.max() <= 100
    suffixes = [text[end - 34 : end] for end in starts + sizes]
    assert len(set(zip(suffixes, triggers))) == len(set(suffixes)) < len(text) / 25


def test_empty_input(spark):
    assert remove_repeated_substrings(create_documents_df(spark, [])).isEmpty()
