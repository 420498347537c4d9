"""Tests that writes are audited and that a table failing reconciliation is never committed."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from halfstar.errors import DataCheckError
from halfstar.operators.splits import SplitRule
from halfstar.plans import loading, study
from halfstar.plans.auditing import store_audited_splits
from halfstar.plans.own_tables import Field, run_table_study
from halfstar.sources.audit import AuditMetrics, row_checksum
from halfstar.sources.models import ModelStore
from halfstar.sources.stored import SnapshotTable
from tests.support import assert_rows, create_df


def test_audit_metrics_are_additive_and_detect_changed_rows(spark, output):
    full_table, subset_table = (
        SnapshotTable(output / name, row_checksum("id")) for name in ("whole", "part")
    )
    full_table.replace(spark.range(100, numPartitions=3))
    subset_table.replace(spark.range(40))
    remaining_metrics = full_table.tally() - subset_table.tally()
    for ids, message in [
        (range(41, 100), "59 rows"),
        ([41, *range(41, 100)], "other rows"),
    ]:
        with pytest.raises(DataCheckError, match=message):
            subset_table.replace(
                create_df(spark, zip(ids), "id BIGINT"), expected=remaining_metrics
            )
    assert SnapshotTable(output / "part").tally().n == subset_table.read().count() == 40
    subset_table.replace(spark.range(99, 39, -1), expected=remaining_metrics)
    subset_table.replace(spark.range(0), expected=AuditMetrics(0, 0))


def test_load_detects_dropped_rows_from_write_metrics(
    spark, odd_dir, output, monkeypatch
):
    original_enrich = loading.enrich
    monkeypatch.setattr(type(spark.range(0)), "count", pytest.fail)
    monkeypatch.setattr(
        loading,
        "enrich",
        lambda *args: original_enrich(*args).filter("user_id != 2000"),
    )
    with pytest.raises(DataCheckError, match="enriched got"):
        loading.load_enriched_archive(spark, odd_dir, output.path)
    assert not SnapshotTable(output / "enriched").exists()


@pytest.mark.parametrize(
    "job, step, refused",
    [
        (study.prepare_study_splits, "holdout", "validation"),
        (store_audited_splits, "tuning", "test"),
    ],
)
def test_split_fails_when_rows_are_dropped(
    spark, odd_dir, output, monkeypatch, job, step, refused
):
    original_split = getattr(SplitRule, step)

    def split_and_drop_rows(*args):
        split = original_split(*args)
        return replace(split, held=split.held.filter("rating != 3"))

    monkeypatch.setattr(type(spark.range(0)), "count", pytest.fail)
    monkeypatch.setattr(SplitRule, step, split_and_drop_rows)
    with pytest.raises(DataCheckError, match=f"{refused} got"):
        job(spark, odd_dir, output.path)
    assert not SnapshotTable(output / refused).exists()


def test_table_study_casts_string_columns_and_saves_results(spark, output):
    rows = [
        (f"k{i}", f"{10 * (i % 3) + i % 7}", ["1", " 2", "n/a"][i % 3], 0)
        for i in range(150)
    ]
    rows += [("unread", "n/a", "1", 0), ("endless", "inf", "1", 0)]
    input_df = create_df(
        spark, rows, "key STRING, `net.price` STRING, `shop no` STRING, rating INT"
    )
    fields = (
        Field("key", "STRING"),
        Field("net.price", "FLOAT"),
        [Field("shop no", "INT")],
    )
    result = run_table_study(input_df, *fields, output, grid=[0, 50])
    assert_rows(
        result.rows().select("row_id", "target"),
        [(r[0], float(r[1])) for r in rows[:150]],
    )
    model = ModelStore(output / "model").load()
    ((_, shop_effects_df),) = model.tables.items()
    means = {row.level_0: model.mu + row.effect for row in shop_effects_df.collect()}
    assert model.lam == 0 and means == pytest.approx({1: 3, 2: 13, None: 23}, abs=0.5)
    expected_df = (
        result.rows()
        .dropna()
        .agg(F.count("*"), F.expr("sqrt(avg(pow(target - pred, 2)))"))
    )
    assert_rows(
        SnapshotTable(output / "validation_error").read(), expected_df.collect()
    )
