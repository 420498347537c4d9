"""Small test corpora. All words, names and numbers are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id LONG, text STRING"
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu é ön".split()

# Names of the intermediate columns that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "doc digest row rank n lines chars salt fingerprint root score token tokens words host path "
    "rule verdict address spans start end form shard listed ids first count column _salt _matched"
).split()


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(words(rng, n_words))


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_df(spark, rows, DOCUMENTS_SCHEMA)


def edge_case_rows(rng: random.Random, first_id: int = 1_000) -> list[tuple]:
    """Return edge cases: null and duplicate ids, null, blank and long texts, and duplicate rows."""
    shared_text = random_text(rng, 40)
    duplicate_row_text = random_text(rng, 40)
    texts = [
        None,
        "",
        " \n\t\n",
        "x",
        "😀 Ünï ΣΑΣ",
        "\n".join(random_text(rng, 300) for _ in range(100)),
    ]
    return [
        *enumerate(texts, first_id),
        *[(first_id + 10, duplicate_row_text)] * 3,
        (first_id + 11, shared_text),
        (first_id + 11, random_text(rng, 40)),
        (None, shared_text),
        (None, random_text(rng, 40)),
        (None, None),
    ]


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: F.lit(name) for name in INTERNAL_COLUMN_NAMES})


def deduplicate_and_sort(rows: Iterable[tuple]) -> list[tuple]:
    """Return distinct ``(doc_id, text)`` rows sorted by id (nulls last), then by text hash."""

    def sort_key(row: tuple) -> tuple:
        digest = xxhash.xxh64((row[1] or "").encode(), seed=42).digest()
        return row[0] is None, row[0] or 0, int.from_bytes(digest, "big", signed=True)

    return sorted(set(rows), key=sort_key)
