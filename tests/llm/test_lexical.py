import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from halfstar.llm.lexical import (
    ItemIndex,
    group_equivalent_bags,
    rank_documents,
    build_term_bags,
)
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_rows, create_df, get_query_plan

ITEMS_SCHEMA = "item_id LONG, text STRING"


def reference_ranking(docs, items, k):
    """Yield the top ``k`` matching documents for each item using brute-force BM25 scoring."""

    def tokenize(text):
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)

    bags = [(doc_id, bag) for doc_id, text in docs if (bag := Counter(tokenize(text)))]
    n_docs = len(bags)
    n_terms = sum(bag.total() for _, bag in bags)
    doc_freq = Counter(term for _, bag in bags for term in bag)

    def score(bag, query):
        length_norm = 25 + 75 * bag.total() * n_docs // n_terms
        idfs = [
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[t] + 1)))
            for t in query
        ]
        return sum(
            idf * (10**9 * bag[t] // (1000 * bag[t] + 8 * length_norm))
            for idf, t in zip(idfs, query)
        )

    for item_id, text in set(items):
        scored = sorted(
            (-score(bag, tokenize(text)), i is None, i or 0, i) for i, bag in bags
        )
        for rank, (neg_score, _, _, doc_id) in enumerate(scored[:k], 1):
            if neg_score:
                yield item_id, rank, doc_id, -neg_score


@pytest.mark.parametrize("batch_bytes", [2**22, 900])
def test_ranking_by_equivalence_class_matches_brute_force(spark, batch_bytes):
    rng = random.Random(1)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    rows = [(i, random_text(rng, rng.randint(1, 60))) for i in range(-20, 200)]
    rows += [(i, rows[5][1]) for i in rng.sample(range(300, 900), 120)]
    rows += [(950, "BA_ce-DI\x00fo É é ba 42"), (None, "rare"), (2**63 - 1, "rare")]
    rows += edge_case_rows(rng)
    items = [(i, random_text(rng, 8)) for i in range(20)] + [
        (20, rows[5][1]),
        (21, "ba BA ba ce 42 É"),
    ]
    items += [
        (22, None),
        (23, "?!"),
        (24, "unheard"),
        (None, "rare"),
        items[0],
        (1, "ΣΑΣ Ünï"),
    ]
    docs = create_documents_df(session, rows)
    queries = create_df(session, items, ITEMS_SCHEMA)
    result = rank_documents(
        *map(with_clashing_columns, (docs, queries)), 10, batch_bytes
    )
    assert_rows(result, reference_ranking(rows, items, 10))


def test_breaks_ties_across_equivalence_classes_by_doc_id(spark):
    rows = [(i, ["red fox", "red owl", "red elk"][i % 3]) for i in range(30)] + [
        (99, "blue")
    ]
    items = [(1, "red"), (2, "fox owl elk")]
    result = rank_documents(
        create_documents_df(spark, rows), create_df(spark, items, ITEMS_SCHEMA), 4
    )
    assert_rows(
        result.drop("score"),
        [(item_id, i + 1, i) for item_id in (1, 2) for i in range(4)],
    )


def test_groups_by_term_bag_and_length_despite_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *columns: F.col("m") * 0)
    texts = [
        "red fox a",
        "b fox RED",
        "fox red c",
        "red red fox",
        "red fox a b c d e f",
        "none",
    ]
    index = ItemIndex.of(pa.table({"item_id": [1], "text": ["red fox"]}))
    bags = build_term_bags(
        create_documents_df(spark, enumerate(texts)),
        spark.sparkContext.broadcast(index),
    )
    classes = group_equivalent_bags(bags, n_docs=6, n_terms=21, k=2)
    assert sorted(row.members for row in classes.collect()) == [[0, 1], [3], [4]]
    assert re.search(r"WindowGroupLimit.*Partial", get_query_plan(classes))


def test_no_documents_or_no_items(spark):
    non_empty, empty = [(1, "red fox")], []
    for rows, items in [
        (non_empty, empty),
        (empty, non_empty),
        ([(1, None)], non_empty),
    ]:
        assert rank_documents(
            create_documents_df(spark, rows), create_df(spark, items, ITEMS_SCHEMA)
        ).isEmpty()
