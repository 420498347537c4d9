"""Tests for benchmark contamination detection. All benchmark questions are synthetic."""

import random
import re
from itertools import product

import pytest

from halfstar.llm import rows as row_helpers
from halfstar.llm.contamination import (
    _build_item_windows,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    random_text,
    with_clashing_columns,
    words,
)
from tests.support import assert_rows, create_df

ITEMS_SCHEMA = "item_id LONG, text STRING"
QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to school while {1} rides {3} {4} on a bus. "
    "How much farther does {1} travel than {0} in the morning?"
)
SHORT_QUESTION = "What is the capital of the smallest country on earth?"


def test_detects_variants_with_consistent_slot_substitutions(spark):
    original = QUESTION_TEMPLATE.format("Alice", "Bob", "3", "12.5", "miles")
    numbers = "1 2 3 4 5 6 7 8 9 10 11 12 13 14 and so"
    items = [
        (1, original),
        (2, SHORT_QUESTION),
        (3, "Is it so?"),
        (4, None),
        (5, numbers),
        (9, original),
    ]
    inconsistent = QUESTION_TEMPLATE.replace(
        "{1} travel than {0}", "Cleo travel than Dan"
    )
    cases = [
        (f"Homework: {original} Thanks", (True, True, 1)),
        (original.upper().replace(" ", " ** "), (True, True, 1)),
        (original.title(), (True, True, 1)),
        (
            QUESTION_TEMPLATE.format("Priya", "Émile", "seven", "1,200", "km"),
            (True, False, 1),
        ),
        (inconsistent.format("Priya", "Omar", "7", "9", "km"), (False, False, None)),
        (
            QUESTION_TEMPLATE.format("Omar", "Omar", "7", "7", "km"),
            (False, False, None),
        ),
        (f"Quiz.\n{SHORT_QUESTION.lower()}", (True, True, 2)),
        (SHORT_QUESTION.replace("smallest", "largest"), (False, False, None)),
        ("Is it so?", (True, True, 3)),
        ("Is it so cold?", (False, False, None)),
        ("9 8 7 6 5 4 3 2 1 0 1 2 3 4 and so", (False, False, None)),
        (numbers, (True, True, 5)),
    ]
    docs = create_documents_df(spark, enumerate(text for text, _ in cases))
    result = find_contamination(docs, create_df(spark, items, ITEMS_SCHEMA)).drop(
        "n_windows"
    )
    assert_rows(result, [(i, *expected) for i, (_, expected) in enumerate(cases)])


def test_detects_variants_of_items_that_are_mostly_slots(spark):
    template = "{0} runs {1} {2} in {3} minutes. How many minutes for {4} {5}?"

    def format_range(start):
        return ", ".join(map(str, range(start, start + 16)))

    items = [
        (1, template.format("Sam", 5, "miles", 40, 8, "miles")),
        (2, f"Find {format_range(1)} summed"),
        (3, f"Find {format_range(1)} multiplied"),
        (4, format_range(200)),
    ]
    cases = [
        (template.format("Lea", 7, "km", 30, 9, "km"), (True, False, 1)),
        (template.format("Lea", 7, "km", 7, 7, "feet"), (False, False, None)),
        (f"Homework. Find {format_range(50)} summed, please", (True, False, 2)),
        (f"Find {format_range(50)} multiplied", (True, False, 3)),
        (f"Find {format_range(50)} in the timetable", (False, False, None)),
        (format_range(50), (False, False, None)),
        (format_range(200), (True, True, 4)),
    ]
    docs = create_documents_df(spark, enumerate(text for text, _ in cases))
    result = find_contamination(docs, create_df(spark, items, ITEMS_SCHEMA)).drop(
        "n_windows"
    )
    assert_rows(result, [(i, *expected) for i, (_, expected) in enumerate(cases)])


def test_detects_variants_with_substituted_pronouns(spark):
    named = "{0} has {1} pears and {2} gives {3} aunt some, who thanks {4}. How many has {2} left?"
    unnamed = "{0} walks to {1} school and then {0} runs all the way home again"
    items = [
        (1, named.format("Ada", 9, "she", "her", "her")),
        (2, unnamed.format("she", "her")),
    ]
    texts = [
        named.format("Omar", 4, "he", "his", "him"),
        unnamed.format("he", "his"),
        items[1][1],
    ]
    result = find_contamination(
        create_documents_df(spark, enumerate(texts)),
        create_df(spark, items, ITEMS_SCHEMA),
    )
    expected = [(0, True, False, 1), (1, True, False, 2), (2, True, True, 2)]
    assert_rows(result.drop("n_windows"), expected)


def test_short_items_match_only_whole_sentences_or_lines(spark):
    trivia = "Who wrote the novel Moby Dick first?"
    arithmetic = "Add 2 and 3. Answer now."
    cases = [
        (trivia, 1),
        (f'Quiz: "{trivia.upper()}" Nobody knew.', 1),
        (f"menu\n{trivia[:-1]}\r\nfooter", 1),
        (f"Homework! {arithmetic.replace('. ', '.' + chr(10))} Thanks", 2),
        (f"I forget {trivia.lower()}", None),
        ("Add 2 and 3. Then rest. Answer now.", None),
        ("...", None),
    ]
    items = create_df(
        spark, [(1, trivia), (2, arithmetic), (3, "?"), (4, "")], ITEMS_SCHEMA
    )
    result = find_contamination(
        create_documents_df(spark, enumerate(text for text, _ in cases)), items
    )
    expected = [
        (i, item_id is not None, item_id) for i, (_, item_id) in enumerate(cases)
    ]
    assert_rows(result.select("doc_id", "contaminated", "item_id"), expected)


SLOT_VALUES = {
    "name": [
        "Tom",
        "Ann",
        "Will",
        "Miles",
        "May",
        "Mary Ann",
        "Jean-Luc",
        "Dr. O'Neil",
        "Émile",
    ],
    "number": [
        "5",
        "1,200.5",
        "3/4",
        "1 1/2",
        "two hundred",
        "twenty-five",
        "2 million",
        "seven",
    ],
    "unit": ["km", "miles", "kg", "dollars", "€", "hours"],
}
PROBLEM_TEMPLATES = [
    "name1 buys number1 apples at the market and gives number2 of them to name2 . "
    "How many apples are left?",
    "If name1 drives number1 unit1 on the first trip and name2 adds number2 unit1 , "
    "how far behind is name1 ?",
    "A crate holds number1 unit1 of sand. After name1 takes number2 unit1 , what share remains?",
    "What is the remainder when number1 is divided by number2 ?",
]


def fill_template(rng, template, slips=0):
    """Fill a template with random values and return ``(kind, text)`` for each token.

    Up to ``slips`` slots are resampled independently, which can make the values inconsistent.
    """
    sampled = {kind: rng.sample(values, 3) for kind, values in SLOT_VALUES.items()}
    tokens = [
        (
            (word[:-1], sampled[word[:-1]][int(word[-1])])
            if word[:-1] in SLOT_VALUES
            else (word, word)
        )
        for word in template.split()
    ]
    slots = [pos for pos, (kind, _) in enumerate(tokens) if kind in SLOT_VALUES]
    for pos in rng.sample(slots, min(slips, len(slots))):
        tokens[pos] = tokens[pos][0], rng.choice(sampled[tokens[pos][0]])
    return tokens


def spoken(tokens):
    return " ".join(text for _, text in tokens).replace(" .", ".").replace(" ,", ",")


def test_detects_all_injected_variants_regardless_of_value_length(spark):
    rng = random.Random(3)
    items = create_df(
        spark,
        [(i, spoken(fill_template(rng, t))) for i, t in enumerate(PROBLEM_TEMPLATES)],
        ITEMS_SCHEMA,
    )
    variants = [
        spoken(fill_template(rng, PROBLEM_TEMPLATES[i % 4])) for i in range(200)
    ]
    variants.append(
        "If Bo drives $3 on the first trip and Al adds $4, how far behind is Bo's?"
    )
    texts = [
        f"{random_text(rng, 20)} Homework {variant} {random_text(rng, 20)}"
        for variant in variants
    ]
    result = find_contamination(create_documents_df(spark, enumerate(texts)), items)
    assert_rows(
        result.select("doc_id", "item_id"),
        [*((i, i % 4) for i in range(200)), (200, 1)],
    )


def reference_verdict(doc, items, window_size=13):
    """Return ``(contaminated, verbatim)`` by comparing each item's windows at every offset."""

    def build_ngrams(tokens):
        terms = re.findall(r"\d[\d.,]*|\w+|€", spoken(tokens).lower())
        return {
            tuple(terms[i : i + window_size])
            for i in range(len(terms) - window_size + 1)
        }

    verbatim = any(build_ngrams(doc) & build_ngrams(item) for item in items)
    template_match = False
    for item, offset in product(items, range(-30, len(doc))):
        pairs, matched = set(), False
        for i in range(max(-offset, 0), len(item) - window_size + 1):
            item_window, doc_window = (
                item[i : i + window_size],
                doc[i + offset : i + offset + window_size],
            )
            if [kind for kind, _ in item_window] == [kind for kind, _ in doc_window]:
                matched = True
                pairs |= {
                    (a, b)
                    for a, b in zip(item_window, doc_window)
                    if a[0] in SLOT_VALUES
                }
        one_to_one = min(len({a for a, _ in pairs}), len({b for _, b in pairs}))
        template_match |= matched and 5 * one_to_one >= 4 * len(pairs)
    return verbatim or template_match, verbatim


def test_detection_matches_reference_on_random_texts(spark):
    rng = random.Random(4)

    def make_template():
        slots = (f"{rng.choice(list(SLOT_VALUES))}{rng.randrange(3)}" for _ in range(6))
        return (
            " ".join(f"{random_text(rng, rng.randint(2, 4))} {slot}" for slot in slots)
            + " end"
        )

    def make_padding():
        return [(word, word) for word in words(rng, rng.randint(1, 9))]

    templates = [make_template() for _ in range(5)]
    items = [fill_template(rng, template) for template in templates]
    texts = []
    for i in range(300):
        variant = (
            items[i % 5]
            if i % 6 == 0
            else fill_template(rng, templates[i % 5], slips=i % 4)
        )
        texts.append(
            make_padding()
            + variant[rng.randrange(8) :][: rng.randint(11, 25)]
            + make_padding()
        )
    expected = [(i, *reference_verdict(text, items)) for i, text in enumerate(texts)]
    assert {row[1:] for row in expected} == {
        (True, True),
        (True, False),
        (False, False),
    }
    docs, benchmark = (enumerate(map(spoken, rows)) for rows in (texts, items))
    result = find_contamination(
        create_documents_df(spark, docs), create_df(spark, benchmark, ITEMS_SCHEMA)
    )
    assert_rows(result.select("doc_id", "contaminated", "verbatim"), expected)


@pytest.mark.parametrize("limit", [1_000_000, -1])
def test_counts_matching_windows_at_any_offset(
    spark_without_broadcasts, monkeypatch, limit
):
    monkeypatch.setattr(row_helpers, "MAX_BROADCAST_KEYS", limit)
    spark = spark_without_broadcasts
    rng = random.Random(1)
    item = words(rng, 30)
    lengths = {
        100 * offset + length: length for offset in range(15) for length in (12, 13, 20)
    }
    rows = [
        (
            doc_id,
            " ".join(
                ["pad"] * (doc_id // 100)
                + item[5 : 5 + length]
                + ["end"] * (doc_id % 2)
            ),
        )
        for doc_id, length in lengths.items()
    ]
    items = create_df(spark, [(None, " ".join(item))], ITEMS_SCHEMA)
    result = find_contamination(create_documents_df(spark, rows), items)
    assert_rows(
        result.select("doc_id", "n_windows"), [(i, n - 12) for i, n in lengths.items()]
    )


def test_deduplicates_template_windows_across_variants(spark):
    variants = [
        (i, QUESTION_TEMPLATE.format("Ana", "Bo", i, i + 1, "km")) for i in range(200)
    ]
    windows = _build_item_windows(create_df(spark, variants, ITEMS_SCHEMA), 13, 8)
    assert windows.count() == windows.select("hash").distinct().count()


def test_drop_contaminated_preserves_clean_rows_and_columns(spark):
    rng = random.Random(2)
    clean_rows = edge_case_rows(rng)
    leaked_text = f"{random_text(rng, 30_000)} {SHORT_QUESTION}"
    docs = with_clashing_columns(
        create_documents_df(
            spark, [*clean_rows, *[(None, leaked_text), (1_011, SHORT_QUESTION)] * 2]
        )
    )
    result = drop_contaminated(
        docs,
        with_clashing_columns(
            create_df(spark, [(1, SHORT_QUESTION)] * 2, ITEMS_SCHEMA)
        ),
    )
    assert result.columns == docs.columns
    assert_rows(result.select("doc_id", "text"), clean_rows)


def test_no_documents_or_no_items(spark):
    assert find_contamination(
        create_documents_df(spark, []),
        create_df(spark, [(1, SHORT_QUESTION)], ITEMS_SCHEMA),
    ).isEmpty()
    result = find_contamination(
        create_documents_df(spark, [(1, SHORT_QUESTION)]),
        create_df(spark, [], ITEMS_SCHEMA),
    )
    assert_rows(result, [(1, False, False, 0, None)])
