"""Tests for additive models, using eight ratings whose effects are known as exact fractions."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from halfstar.functions.metrics import rmse
from halfstar.operators import partitioning, tuning
from halfstar.operators.factors import ALL_STAGES, DATE, GENRES, HOUR, ITEM, USER
from halfstar.operators.fitting import fit_effects, fit_grid, fit_separately
from halfstar.sources.models import ModelStore
from halfstar.sources.stored import VersionLog
from tests import brute_force
from tests.support import assert_rows, create_df

SCHEMA = "user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT, genres STRING"
TRAIN_ROWS = [
    (1, 10, 5.0, 1105002000, "A|B"),
    (1, 20, 4.0, 1105045200, "A|B"),
    (2, 10, 4.0, 1105002000, "A|B"),
    (2, 30, 2.0, 1105131600, None),
    (3, 10, 4.5, 1105088400, "A|B"),
    (3, 20, 3.0, 1105131600, "A|B"),
    (3, 30, 1.0, 1105045200, None),
    (4, 20, 4.5, 1105088400, "A|B"),
]
TEST_ROWS = [
    (1, 30, 2.5, 1105088400, None),
    (2, 20, 3.5, 1105045200, "A|B"),
    (4, 10, 4.5, 1105131600, "A|B"),
]
CURVES_SCHEMA = "model STRING, lam DOUBLE, rmse DOUBLE"


@pytest.fixture(scope="module")
def train(spark):
    return create_df(spark, TRAIN_ROWS, SCHEMA)


@pytest.fixture(scope="module")
def held(spark):
    return create_df(spark, TEST_ROWS, SCHEMA)


@pytest.fixture(scope="module")
def five_stages(train):
    return fit_grid(train, ALL_STAGES, [0.0, 1.0, 2.5])


def compute_model_rmse(model, df):
    return model.residuals(df).agg(rmse(F.col("residual"))).first()[0]


@pytest.mark.parametrize(
    "factor, effects",
    [
        (ITEM, {10: 3 / 4, 20: 1 / 4, 30: -4 / 3}),
        (USER, {1: 1 / 3, 2: -5 / 36, 3: -5 / 12, 4: 3 / 8}),
        (GENRES, {"A|B": 67 / 504, None: -7 / 27}),
        (DATE, {date(2005, 1, 6): -1009 / 7560, date(2005, 1, 7): 409 / 3780}),
        (HOUR, {9: 6547 / 37800, 21: -1123 / 6300}),
    ],
)
def test_each_stage_fits_residuals_of_previous_stages(five_stages, factor, effects):
    assert_rows(
        five_stages.at(1.0).tables[factor].select(factor.column, "effect"),
        effects.items(),
    )


def test_grid_fit_matches_separate_fits_per_model_and_penalty(five_stages, held):
    expected = [
        (
            spec.name,
            lam,
            brute_force.ReferenceModel(
                TRAIN_ROWS, [f.name for f in spec.factors], lam
            ).rmse(TEST_ROWS),
        )
        for spec in tuning.STAGED_MODELS
        for lam in five_stages.penalties
    ]
    assert_rows(
        tuning.compute_error_curves(five_stages, held, tuning.STAGED_MODELS), expected
    )
    assert compute_model_rmse(five_stages.at(1.0), held) == pytest.approx(
        0.116003, abs=1e-6
    )


@pytest.mark.parametrize("busiest_user", [0, 40])
def test_grouping_large_input_by_user_preserves_effects(
    spark, monkeypatch, busiest_user
):
    monkeypatch.setattr(partitioning, "MANY_SPLITS_BYTES", 0)
    users = [*range(40), *range(40), *[1] * busiest_user]
    rows = [(user, i % 7, 1.0 + i % 5, 0) for i, user in enumerate(users)]
    user_effects_df = (
        fit_grid(create_df(spark, rows), [ITEM, USER], [1.0, 2.0]).at(2.0).tables[USER]
    )
    expected = brute_force.ReferenceModel(rows, ["item", "user"], 2.0).effects["user"]
    assert_rows(user_effects_df.select("user_id", "effect"), expected.items())


def test_fit_supports_any_factor_order(train, held):
    expected = brute_force.ReferenceModel(
        TRAIN_ROWS, ["hour", "genres", "user", "date"], 1.0
    ).rmse(TEST_ROWS)
    model = fit_effects(train, [HOUR, GENRES, USER, DATE], 1.0)
    assert compute_model_rmse(model, held) == pytest.approx(expected)


def test_separately_fitted_effects_are_independent(train, held):
    model = fit_separately(train, [ITEM, USER], [0.0]).at(0.0)
    user_effects_df = model.tables[USER].select("user_id", "effect")
    assert_rows(user_effects_df, [(1, 1), (2, -1 / 2), (3, -2 / 3), (4, 1)])
    assert compute_model_rmse(model, held) == pytest.approx(0.585314, abs=1e-6)


def test_predictions_are_not_clipped(train, held):
    predictions_df = fit_effects(train, [ITEM, USER], lam=0.0).predict(held)
    assert predictions_df.filter("user_id = 4").first().pred == pytest.approx(31 / 6)


def test_refit_preserves_global_mean_of_tuned_model(train):
    tuned = fit_effects(train.filter("rating = 3"), [ITEM], lam=1.0)
    refitted = tuning.refit(tuned, train)
    assert (refitted.mu, refitted.n_rows()) == (3.0, len(TRAIN_ROWS))
    assert refitted.tables[ITEM].filter("item_id = 10").first().effect == 9 / 8


def test_unseen_level_gives_zero_effect_or_null_prediction(spark, five_stages):
    row = (4, 30, 2.0, 1105261200, None)
    model = five_stages.at(1.0)
    df = create_df(spark, [row], SCHEMA)
    expected = brute_force.ReferenceModel(
        TRAIN_ROWS, [factor.name for factor in ALL_STAGES], 1.0
    ).predict(row)
    lenient_df = model.predict(df, on_unseen="zero")
    assert_rows(lenient_df.select("b_date", "n_unseen", "pred"), [(None, 1, expected)])
    assert model.predict(df).first().pred is None


def test_rejects_negative_penalty(train):
    with pytest.raises(ValueError, match="penalty"):
        fit_effects(train, [ITEM], lam=-1.0)


def test_grid_search_finds_best_penalties_for_single_effect_models(train, held):
    best_df = tuning.select_best_penalties(
        tuning.run_grid_search(train, held, tuning.SINGLE_EFFECT_MODELS)
    )
    rounded_df = best_df.withColumn("rmse", F.round("rmse", 6))
    assert_rows(rounded_df, [("reg_item", 1.5, 0.245562), ("reg_user", 10.0, 0.855278)])


def test_selection_breaks_ties_by_lowest_penalty_and_ignores_null_rmse(spark):
    rows = [("a", 1.0, None), ("a", 3.0, 0.5), ("a", 2.0, 0.5), ("b", 1.0, None)]
    curves_df = create_df(spark, rows, CURVES_SCHEMA)
    assert_rows(
        tuning.select_best_penalties(curves_df), [("a", 2.0, 0.5), ("b", None, None)]
    )
    flagged_df = curves_df.withColumn("best", tuning.is_best(["lam"], per=["model"]))
    assert_rows(flagged_df.filter("best"), [("a", 2.0, 0.5, True)])


def test_model_selection_excludes_effect_below_min_gain(spark):
    rows = [
        ("reg_genres", 5.0, 0.8660),
        ("reg_date", 5.0, 0.8645),
        ("reg_hour", 5.0, 0.8640),
    ]
    leaderboard_df = tuning.leaderboard(create_df(spark, rows, CURVES_SCHEMA))
    assert tuning.select_simplest_model(leaderboard_df).first().model == "reg_date"
    assert (
        tuning.select_simplest_model(leaderboard_df, min_gain=0.0).first().model
        == "reg_hour"
    )


def test_study_models_are_grouped_into_two_fits():
    assert [
        len(group) for group in tuning.group_models_by_fit(tuning.STUDY_MODELS)
    ] == [5, 4]


def test_interrupted_save_preserves_previous_model(
    five_stages, held, output, monkeypatch
):
    store = ModelStore(output)
    original_commit = VersionLog.commit
    store.save(five_stages.at(1.0))

    def interrupt_before_final_commit(folder, metadata):
        if "stages" in metadata:
            raise InterruptedError
        original_commit(folder, metadata)

    monkeypatch.setattr(VersionLog, "commit", interrupt_before_final_commit)
    with pytest.raises(InterruptedError):
        store.save(five_stages.at(2.5))
    loaded = store.load()
    assert (loaded.mu, loaded.lam, tuple(loaded.tables)) == (3.5, 1.0, ALL_STAGES)
    assert compute_model_rmse(loaded, held) == pytest.approx(0.116003, abs=1e-6)
