"""Corpus pipeline tests. All documents, insults and benchmark items are synthetic."""

import random

import pytest

import corpus_pipeline
from halfstar.sources.scratch import materialize
from tests.llm.corpus import edge_case_rows, random_text, with_clashing_columns
from tests.llm.test_toxicity import LABELS_SCHEMA, random_toxic_text
from tests.support import create_df

CORPUS_SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"
TOXIC_IDS = set(range(0, 300, 5))


def write_input_tables(spark, folder, rows, labels, benchmark_items):
    corpus_rows = [
        (doc_id, text, None, "web", text and len(text) or None) for doc_id, text in rows
    ]
    tables = {
        "documents": with_clashing_columns(
            create_df(spark, corpus_rows, CORPUS_SCHEMA)
        ),
        "labels": create_df(spark, labels, LABELS_SCHEMA),
        "benchmark": create_df(spark, benchmark_items, "item_id LONG, text STRING"),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(1)
    rows = [
        (i, random_toxic_text(rng, 60) if i in TOXIC_IDS else random_text(rng, 60))
        for i in range(300)
    ]
    benchmark_text = random_text(rng, 20)
    long_text = random_text(rng, 3_000)
    rows += [
        (400, rows[1][1]),
        (401, f"A line of its own.\n{rows[2][1]}"),
        (402, long_text),
        (403, f"{long_text} again"),
        (404, f"{random_text(rng, 40)} {benchmark_text}"),
        *edge_case_rows(rng),
    ]
    labels = [(i, int(i in TOXIC_IDS)) for i in range(250)]
    return write_input_tables(
        spark, tmp_path_factory.mktemp("corpus"), rows, labels, [(1, benchmark_text)]
    )


@pytest.fixture(scope="module")
def whole_run(spark, folder, pool):
    return pool.submit(corpus_pipeline.run, spark.newSession(), folder)


@pytest.fixture(scope="module")
def outputs(spark, folder, whole_run):
    """Return the pipeline's input DataFrame followed by the output of each stage."""
    stage_dfs = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folder)))
    return stage_dfs


def test_each_stage_removes_only_expected_documents(outputs):
    ids = [{row.doc_id for row in df.select("doc_id").collect()} for df in outputs]
    removed = [before - after for before, after in zip(ids, ids[1:])]
    assert removed == [TOXIC_IDS, {400}, {403, 1_001, 1_002}, {404}, set()]


def test_stages_preserve_columns_and_update_n_chars(outputs):
    assert all(df.dtypes == outputs[0].dtypes for df in outputs[:-1])
    edited = outputs[-2].filter("doc_id = 401").first()
    assert (edited.text, edited.n_chars, edited.row) == (
        "A line of its own.",
        18,
        "row",
    )


def test_every_remaining_document_is_tokenized_once(outputs):
    token_rows = (
        outputs[-1].filter("doc_id IN (401, 1000, 1010)").orderBy("doc_id").collect()
    )
    assert [row.doc_id for row in token_rows] == [401, 1_000, 1_010]
    assert [(row.n_tokens, len(row.ids)) for row in token_rows[:2]] == [(6, 6), (0, 0)]


def test_run_applies_stages_in_order(outputs, whole_run):
    actual = whole_run.result().collect()
    expected = outputs[-1].collect()
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, [], [], [])
    ).isEmpty()
