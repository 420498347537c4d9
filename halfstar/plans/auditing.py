"""Write the holdout and tuning splits, reconciling row counts and checksums on write."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions import calendar
from halfstar.operators.sampling import add_sample_keys
from halfstar.operators.splits import (
    HOLDOUT_SEED,
    RATING_SPLIT_RULE,
    TUNING_SEED,
    SplitRule,
)
from halfstar.plans.inputs import read_ratings_for_split
from halfstar.session import run_concurrently
from halfstar.sources.audit import AuditMetrics, materialize_with_metrics, row_checksum
from halfstar.sources.files import Location
from halfstar.sources.scratch import resolve_output_folder, scratch_scope
from halfstar.sources.stored import SnapshotTable
from halfstar.sources.tables import create_summary_df

# Maps each parent dataset to its child splits. "whole" is the full input.
CHILD_SPLITS = {"whole": ("dev", "validation"), "dev": ("train", "dropped", "test")}


def write_splits(
    df: DataFrame, output: Location, rule: SplitRule
) -> dict[str, SnapshotTable]:
    """Write the five ``CHILD_SPLITS`` of ``df`` and return their tables, with audit metrics.

    Each split's holdout set is written last. It is committed only if it contains exactly the
    parent's rows minus those of its sibling splits; otherwise a DataCheckError is raised.
    """
    checksum = row_checksum(*df.columns)
    tables = {
        name: SnapshotTable(output / name, checksum)
        for name in chain(*CHILD_SPLITS.values())
    }

    def write_split(
        name: str, split_df: DataFrame, expected: AuditMetrics | None = None
    ) -> AuditMetrics:
        tables[name].replace(split_df.select(*df.columns), expected=expected)
        return tables[name].tally()

    with scratch_scope():
        keyed_df = add_sample_keys(df, HOLDOUT_SEED, TUNING_SEED, columns=rule.columns)
        materialized_df, input_metrics = materialize_with_metrics(keyed_df, checksum)
        outer = rule.holdout(materialized_df)
        dev_metrics, inner = run_concurrently(
            output.spark,
            lambda: write_split("dev", outer.fit),
            lambda: rule.tuning(outer.fit),
        )
        _, train_metrics, dropped_metrics = run_concurrently(
            output.spark,
            lambda: write_split("validation", outer.held, input_metrics - dev_metrics),
            lambda: write_split("train", inner.fit),
            lambda: write_split("dropped", inner.unseen),
        )
        write_split("test", inner.held, dev_metrics - train_metrics - dropped_metrics)
    return tables


def store_audited_splits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the rating history's splits, reconcile each with its parent, and return row counts."""
    ratings_df = read_ratings_for_split(spark, data_dir).withColumn(
        "date", calendar.date(F.col("ts"))
    )
    tables = write_splits(
        ratings_df, resolve_output_folder(spark, output_dir), RATING_SPLIT_RULE
    )
    summary_rows = []
    for parent, children in CHILD_SPLITS.items():
        counts = {name: tables[name].tally().n for name in children}
        summary_rows += [
            (name, parent, n, sum(counts.values())) for name, n in counts.items()
        ]
    return create_summary_df(
        spark, summary_rows, "split STRING, parent STRING, n BIGINT, n_parent BIGINT"
    )
