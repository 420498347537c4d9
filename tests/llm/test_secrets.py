"""Secret detection tests. All keys and passwords are fake."""

import random
import re

import pytest

from halfstar.llm.randomness import (
    ALPHABETS,
    filter_random_tokens,
    with_randomness_scores,
)
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import create_df

ASSIGNMENT_PATTERN = r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.I | re.A), 1, 8),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile("[0-9a-f]+"), 0, 32),
]
NON_SECRET_TOKENS = [
    "AbstractSingletonProxyFactoryBean",
    "internationalizationalization",
    "com/en/articles/how-to-bake-bread-2",
    "MAXIMUM_NUMBER_OF_RETRIES_2",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "XXXXXXXXXXXXxxxxxxxxxxxx0000",
    "a1a1a1a1a1a1a1a1a1a1a1a1",
    "31415926535897932384626433",
]


def reference_spans(text):
    spans = [
        (match.start(), priority, secret_type, match.end())
        for priority, (secret_type, pattern, group, min_length) in enumerate(
            SECRET_PATTERNS
        )
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return [(secret_type, start, end) for start, _, secret_type, end in sorted(spans)]


def test_random_tokens_have_approximately_uniform_p_values(spark):
    rng = random.Random(3)
    tokens = [("".join(rng.choices(ALPHABETS["base62"], k=48)),) for _ in range(1_500)]
    scored_df = with_randomness_scores(create_df(spark, tokens, "token STRING"))
    p_values = [row.p_value for row in scored_df.collect()]
    for alpha in (0.05, 0.25, 0.5):
        assert sum(p < alpha for p in p_values) / len(tokens) == pytest.approx(
            alpha, abs=0.05
        )


def test_threshold_is_stricter_for_token_lengths_with_excess_low_p_values(spark):
    uniform_p_values = [(i + 0.5) / 500 for i in range(500)]
    rows = [
        (token, "hex", p) for token in ("s" * 20, "l" * 40) for p in uniform_p_values
    ]
    rows += [("s" * 20, "hex", 0.015)] * 200
    scored_df = create_df(spark, rows, "token STRING, encoding STRING, p_value DOUBLE")
    min_p_values = dict(
        filter_random_tokens(scored_df, 0.05).groupBy("token").min("p_value").collect()
    )
    assert min_p_values == pytest.approx({"s" * 20: 0.021, "l" * 40: 0.001})
