import random
from collections import Counter

import pytest

from halfstar.llm import suffixes as suffix_steps
from halfstar.llm.lines import (
    deduplicate_lines,
    drop_repeated_lines,
    explode_numbered_lines,
)
from halfstar.llm.suffixes import (
    find_longest_previous_matches,
    build_rank_levels,
    suffix_array,
)
from tests.llm.corpus import (
    create_documents_df,
    deduplicate_and_sort,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_rows


def find_boilerplate_lines(rows):
    """Return lines at least ten times as frequent as expected by chance, as single-line spans."""
    lines = [
        line.strip(" \t\r")
        for _, text in set(rows)
        if text
        for line in text.split("\n")
    ]
    length_counts = Counter(map(len, lines))
    expected_counts = {
        length: max(n / 2**length, 1) for length, n in length_counts.items()
    }
    return {
        (line,)
        for line, n in Counter(lines).items()
        if n >= 10 * expected_counts[len(line)]
    }


def reference_dedup(rows, min_lines, min_chars):
    """Deduplicate by comparing every span of up to 40 lines with all spans that start earlier."""
    seen = set()
    results = {}
    boilerplate = find_boilerplate_lines(rows)
    for doc_id, text in deduplicate_and_sort(rows):
        lines, deleted = text.split("\n") if text else [], set()
        trimmed = [line.strip(" \t\r") for line in lines]
        for start in range(len(lines)):
            for stop in range(start + 1, min(start + 40, len(lines)) + 1):
                span = tuple(trimmed[start:stop])
                is_eligible = sum(map(len, span)) >= min_chars or span in boilerplate
                if span in seen and len(span) >= min_lines and is_eligible:
                    deleted.update(range(start, stop))
                seen.add(span)
        deduplicated_text = "\n".join(
            line for n, line in enumerate(lines) if n not in deleted
        )
        results[doc_id, text] = text and deduplicated_text, len(lines), len(deleted)
    return [(row[0], *results[row]) for row in rows]


def make_overlapping_rows(rng, count):
    """Build documents from a few distinct lines so that spans of every length repeat and overlap."""
    lines = ["a", "bb", "", " a\t", "cccccc"]
    return [
        (i, "\n".join(rng.choices(lines, k=rng.randint(2, 8)))) for i in range(count)
    ]


@pytest.mark.parametrize("min_lines, min_chars", [(1, 8), (3, 0), (1, 0)])
def test_deduplication_matches_brute_force(
    spark_without_broadcasts, min_lines, min_chars
):
    rng = random.Random(min_lines)
    rows = [*make_overlapping_rows(rng, 60), *edge_case_rows(rng)]
    docs = with_clashing_columns(create_documents_df(spark_without_broadcasts, rows))
    expected = reference_dedup(rows, min_lines, min_chars)
    assert_rows(deduplicate_lines(docs, min_lines, min_chars), expected)


@pytest.mark.parametrize("few", [0, 20_000])
def test_suffix_array_is_sorted_and_finds_longest_previous_matches(
    spark, monkeypatch, few
):
    monkeypatch.setattr(suffix_steps, "FEW_SUFFIXES", few)
    spark, rng = spark.newSession(), random.Random(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    rows = [(i, "\n".join(rng.choices("aab", k=rng.randint(1, 14)))) for i in range(25)]
    lines = explode_numbered_lines(create_documents_df(spark, rows))
    line_ids = {(line.doc, line.n): line.line_id for line in lines.collect()}
    suffixes = {
        (doc, n): [line_ids[doc, i] for i in range(n, 14) if (doc, i) in line_ids]
        for doc, n in sorted(line_ids)
    }
    ranks = {
        (row.doc, row.n): row.slot
        for row in suffix_array(build_rank_levels(lines)).collect()
    }
    assert sorted(suffixes, key=ranks.get) == sorted(suffixes, key=suffixes.get)

    def common_prefix_length(a, b):
        return next(
            (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
        )

    match_lengths = {
        pos: max(
            (
                common_prefix_length(suffix, suffixes[other])
                for other in suffixes
                if other < pos
            ),
            default=0,
        )
        for pos, suffix in suffixes.items()
    }
    expected = [
        (*pos, length, length) for pos, length in match_lengths.items() if length
    ]
    assert_rows(find_longest_previous_matches(lines).drop("digest"), expected)


def test_preserves_columns_and_drops_fully_duplicated_documents(spark):
    rng = random.Random(3)
    first = random_text(rng, 20)
    second = random_text(rng, 20)
    rows = [
        *enumerate(
            [f"{first}\nYes.", f"{first}\nYes.", f"Yes.\n{second}\n{first}", None], 1
        )
    ]
    docs = with_clashing_columns(create_documents_df(spark, rows))
    result = drop_repeated_lines(docs)
    assert result.columns == docs.columns
    expected = [rows[0], (3, f"Yes.\n{second}"), rows[3]]
    assert_rows(
        result.select("doc_id", "text", "lines"), [(*row, "lines") for row in expected]
    )


def test_removes_short_lines_far_more_frequent_than_chance(spark):
    rng = random.Random(4)
    bodies = [f"{random_text(rng, 9)}\n}}\n\n{random_text(rng, 9)}" for _ in range(30)]
    bodies[:3] = [f"Thank you.\n{text}" for text in bodies[:3]]
    rows = [(i, f"{text}\nRead more") for i, text in enumerate(bodies)]
    expected = [rows[0], *enumerate(bodies[1:], 1)]
    result = deduplicate_lines(create_documents_df(spark, rows + [rows[1]] * 20))
    assert_rows(result.select("doc_id", "text"), expected + [expected[1]] * 20)


def test_no_documents(spark):
    assert deduplicate_lines(create_documents_df(spark, [])).isEmpty()
