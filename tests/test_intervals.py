"""Tests that prediction intervals achieve their nominal coverage on new ratings."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.operators.factors import BASELINE_STAGES, DATE, FINAL_STAGES
from halfstar.operators.intervals import predict_with_intervals, estimate_noise_variance
from halfstar.operators.variances import fit_with_estimated_penalties
from halfstar.plans.inputs import read_splits
from tests.support import assert_rows, create_df

USERS, ITEMS, NOISE = 10_000, 600, 0.6
USER_EFFECTS = np.random.default_rng(1).normal(0, 0.7, 2 * USERS)
ITEM_EFFECTS = np.random.default_rng(2).normal(0, 0.4, ITEMS)


def generate_synthetic_ratings(spark, user_ids, seed):
    rng = np.random.default_rng(seed)
    item_ids = rng.integers(ITEMS, size=len(user_ids))
    ratings = rng.normal(3 + USER_EFFECTS[user_ids] + ITEM_EFFECTS[item_ids], NOISE)
    return create_df(spark, zip(user_ids, item_ids, ratings, item_ids))


def compute_interval_coverage(predictions_df):
    return predictions_df.agg(F.expr("avg(int(rating BETWEEN low AND high))")).first()[
        0
    ]


@pytest.fixture(scope="module")
def fit(spark):
    train_df = generate_synthetic_ratings(
        spark, np.repeat(range(USERS), [1, 7] * (USERS // 2)), seed=3
    )
    return fit_with_estimated_penalties(train_df, [*BASELINE_STAGES, DATE])


def test_noise_variance_corrects_for_noise_fitted_by_earlier_stages(fit):
    *_, last_stage = fit.stages.values()
    assert last_stage.noise_variance < 0.9 * NOISE**2
    assert estimate_noise_variance(fit) == pytest.approx(NOISE**2, rel=0.05)


@pytest.mark.parametrize("coverage", [0.5, 0.95])
@pytest.mark.parametrize(
    "first_user", [0, 1, USERS], ids=["one rating", "seven ratings", "unseen"]
)
def test_intervals_achieve_nominal_coverage_for_each_user_group(
    spark, fit, first_user, coverage
):
    test_df = generate_synthetic_ratings(
        spark, np.arange(first_user, first_user + USERS, 2), seed=4
    )
    predictions_df = predict_with_intervals(fit, test_df, coverage)
    assert compute_interval_coverage(predictions_df) == pytest.approx(
        coverage, abs=0.02
    )


def test_std_error_grows_with_fewer_ratings_and_null_user_is_unseen(spark, fit):
    input_df = create_df(spark, [(user, 5, 3.0, 0) for user in (1, 0, USERS, None)])
    std_errors = {
        row.user_id: row.std_error
        for row in predict_with_intervals(fit, input_df).collect()
    }
    assert std_errors[1] < std_errors[0] < std_errors[USERS] == std_errors[None]


def test_intervals_achieve_nominal_coverage_on_validation_split(spark, data_root):
    splits = read_splits(spark, str(data_root / "sf0.01"), genres=True)
    dev_fit = fit_with_estimated_penalties(splits.dev, FINAL_STAGES)
    predictions_df = predict_with_intervals(dev_fit, splits.validation)
    assert compute_interval_coverage(predictions_df) == pytest.approx(0.95, abs=0.015)


def test_empty_training_set_gives_null_intervals(spark):
    empty_fit = fit_with_estimated_penalties(create_df(spark, []), BASELINE_STAGES)
    predictions_df = predict_with_intervals(
        empty_fit, create_df(spark, [(1, 2, 4.0, 0)])
    )
    assert_rows(predictions_df, [(1, 2, 4.0, 0, None, None, None, None)])


@pytest.mark.parametrize("coverage", [0, 1, 95])
def test_rejects_out_of_range_coverage(spark, fit, coverage):
    with pytest.raises(ValueError, match="between 0 and 1"):
        predict_with_intervals(fit, create_df(spark, []), coverage)
