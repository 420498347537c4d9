"""Test that ratings are shuffled before aggregation when per-user sums would be larger."""

import re

import pytest

from halfstar.operators.backtest import run_yearly_backtest
from halfstar.operators.factors import FINAL_STAGES
from halfstar.operators.fitting import fit_grid
from halfstar.operators.penalty_search import (
    compute_baseline_curve,
    cross_validate_penalties,
)
from halfstar.sources.scratch import materialize
from tests.support import assert_same_tables, get_query_plan

NUM_ROWS = 30_000


def ratings(session):
    columns = (
        "id DIV 3 AS user_id",
        "pmod(xxhash64(id), 200) AS item_id",
        "pmod(hash(id), 9) / 2 + 1 AS rating",
        "pmod(xxhash64(id DIV 3), 600000000) AS ts",
        "nullif(string(id % 4), '0') AS genres",
    )
    return materialize(session.range(NUM_ROWS).selectExpr(*columns))


def test_cross_validation_shuffles_ratings_instead_of_per_penalty_sums(spark, traffic):
    ratings_df = ratings(spark)
    with traffic() as metrics:
        cross_validate_penalties(ratings_df).collect()
    assert metrics.shuffled < 80 * NUM_ROWS


def test_backtest_sizes_user_partitions_by_ratings_per_task(spark, monkeypatch):
    monkeypatch.setattr("halfstar.operators.backtest.RATINGS_PER_TASK", NUM_ROWS // 30)
    plan = get_query_plan(run_yearly_backtest(ratings(spark)))
    assert re.findall(r"hashpartitioning\([^)]*user_id[^)]* (\d+)\)", plan) == ["30"]


def test_grid_fit_shuffles_ratings_instead_of_per_penalty_sums(spark, traffic):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20kb")
    ratings_df = ratings(session)
    with traffic() as metrics:
        compute_baseline_curve(ratings_df, ratings_df.filter("user_id < 100")).collect()
    assert metrics.shuffled < 30 * NUM_ROWS


@pytest.mark.parametrize("penalties", [[2.0], [1.0, 2.0]])
def test_repartitioning_by_user_preserves_effects(
    spark, spark_without_broadcasts, penalties
):
    actual, expected = (
        fit_grid(ratings(session), FINAL_STAGES, penalties).at(2.0).to_frame().toArrow()
        for session in (spark_without_broadcasts, spark)
    )
    assert_same_tables(actual, expected)
