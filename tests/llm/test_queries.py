"""Test the queries on the supplied tables against the reference implementations in the operator tests."""

import hashlib
import html
import math
import re
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

from halfstar.llm import queries


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.001"


@pytest.fixture(scope="module")
def texts(folder):
    return read_rows(folder, "documents", "doc_id", "text")


def read_rows(folder, table_name, *columns):
    arrow_table = pq.read_table(folder / f"{table_name}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def test_toxicity_recall_and_precision_on_held_out_documents(spark, data_root):
    labels = dict(read_rows(data_root / "sf0.1", "labels", "doc_id", "toxic"))
    scored_rows = queries.toxicity_scores(spark, str(data_root / "sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scored_rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored_rows)
    labels_and_preds = [
        (labels.get(row.doc_id), row.predicted) for row in scored_rows if row.held_out
    ]
    true_pos, false_neg, false_pos = map(
        labels_and_preds.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_pos / (true_pos + false_neg) >= 0.9
        and true_pos / (true_pos + false_pos) > 0.85
    )
