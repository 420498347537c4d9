"""Tests comparing iterative and approximate jobs with plain Python on the edge-case tables."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from halfstar.operators.evaluation import compute_rmse_interval
from halfstar.operators.sketches import build_distinct_sketches, estimate_quantiles
from halfstar.plans import estimates, tuning
from tests import brute_force, odd_tables
from tests.brute_force import LEVELS, ReferenceModel
from tests.support import create_df

EFFECT_NAMES = ["item", "user", "genres", "date"]

GENRES_BY_ITEM = {
    item: genres for item, _, genres in odd_tables.build_tables()["movies"]
}
ROWS = [(*row, GENRES_BY_ITEM.get(row[1])) for row in odd_tables.valid_ratings()]
DEV, VALIDATION, TRAIN, TEST = brute_force.study_splits(ROWS)


def test_bootstrap_resamples_at_user_level(spark):
    errors = np.random.default_rng(6).normal(size=1_000)
    rows = [(user, error) for user, error in enumerate(errors.tolist())] * 9
    actual = compute_rmse_interval(
        create_df(spark, rows, "user_id BIGINT, residual DOUBLE")
    ).first()
    std_error = np.std(errors**2) / (2 * actual.rmse * math.sqrt(len(errors)))
    expected = (actual.rmse - 1.96 * std_error, actual.rmse + 1.96 * std_error)
    assert (actual.lo, actual.hi) == pytest.approx(expected, abs=std_error / 2)


def test_growth_estimates_are_close_to_exact_counts(spark, odd_dir):
    actual = estimates.approx_matrix_growth(spark, odd_dir).collect()
    assert {row.year: row.n_ratings for row in actual} == Counter(
        map(LEVELS["year"], ROWS)
    )
    for row in actual:
        year_rows = [rating for rating in ROWS if LEVELS["year"](rating) == row.year]
        cumulative_rows = [
            rating for rating in ROWS if LEVELS["year"](rating) <= row.year
        ]
        expected = [
            len({rating[key_index] for rating in rows})
            for rows in (year_rows, cumulative_rows)
            for key_index in (0, 1)
        ]
        assert row[2:] == pytest.approx(expected, rel=0.05, abs=2)


def test_residual_quantile_rank_error_is_within_half_a_percent(spark, odd_dir):
    model = ReferenceModel(ROWS, ["item", "user"])
    residuals_by_band = defaultdict(list)
    for row in ROWS:
        residuals_by_band[math.floor(2 * model.predict(row))].append(
            row[2] - model.predict(row)
        )
    actual = estimates.approx_residual_quantiles(spark, odd_dir).collect()
    assert len(actual) == 5 * len(residuals_by_band)
    for band, pct, n, residual in actual:
        sorted_residuals = sorted(residuals_by_band[band])
        min_rank = max(math.floor(n * (pct - 0.5) / 100), 1)
        max_rank = min(math.ceil(n * (pct + 0.5) / 100) + 1, n)
        assert n == len(sorted_residuals)
        assert (
            sorted_residuals[min_rank - 1] - 1e-9
            <= residual
            <= sorted_residuals[max_rank - 1] + 1e-9
        )


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    n, probabilities = 600_000, [0.05, 0.5, 0.95]
    df = spark.range(n, numPartitions=6).selectExpr(
        "id", f"double(id * 7919 % {n}) AS value"
    )
    distinct_estimate = (
        build_distinct_sketches(df, [], ["id"])
        .selectExpr("hll_sketch_estimate(id)")
        .first()[0]
    )
    assert distinct_estimate != n and distinct_estimate == pytest.approx(n, rel=0.03)
    quantiles = estimate_quantiles(df, [], "value", probabilities).first().value
    assert quantiles == pytest.approx([p * n for p in probabilities], abs=0.005 * n)


def test_finds_heavy_hitters_when_items_outnumber_sketch_counters(spark, tmp_path):
    item_expr = (
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 600 IN (1, 2, 4) THEN -2 ELSE id END"
    )
    item_expr = f"if(id % 600 IN (5, 7), -3, {item_expr})"
    ratings_df = spark.range(300_000).selectExpr(
        "id AS user_id", f"{item_expr} AS item_id", "3D AS rating"
    )
    ratings_df.selectExpr("*", "0L AS ts").write.parquet(
        str(tmp_path / "ratings.parquet")
    )
    actual = estimates.approx_heavy_items(spark, str(tmp_path)).collect()
    assert {row.n_total for row in actual} == {300_000}
    counts = {row.item_id: row.n_estimate for row in actual}
    assert counts == pytest.approx({-1: 100_000, -2: 1_500}, abs=300)
