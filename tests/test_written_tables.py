"""Test that the study and report output tables are consistent with each other and the input."""

from collections import Counter

import pytest

from halfstar.plans.report import study_report
from halfstar.sources.files import Location
from halfstar.sources.models import ModelStore
from halfstar.sources.stored import SnapshotTable
from tests import odd_tables

TABLES = odd_tables.build_tables()


@pytest.fixture(scope="module")
def folder(spark, odd_dir, tmp_path_factory):
    location = Location(spark, str(tmp_path_factory.mktemp("study")))
    study_report(spark, odd_dir, location.path)
    return location


@pytest.fixture(scope="module")
def table(folder):
    return lambda name: SnapshotTable(folder / name).read().toArrow().to_pandas()


@pytest.fixture(scope="module")
def headlines(table):
    return table("report/headlines").set_index("metric").value


def test_valid_and_rejected_rating_counts_reconcile_with_input(table):
    rejected = table("quarantine/rating_lines")
    assert Counter(zip(rejected.line, rejected.reason)) == Counter(
        odd_tables.INVALID_RATING_LINES * 2
    )
    num_valid = len(table("dev")) + len(table("validation"))
    assert num_valid + len(rejected) == len(TABLES["rating_lines"])


def test_movie_lines_with_missing_or_duplicate_ids_are_quarantined(table):
    ids = {row[0] for row in TABLES["movies"][5:]} | {
        row[0] for _, row in odd_tables.MOVIE_LINES
    }
    num_missing_ids = 2 * sum(row[0] is None for _, row in odd_tables.MOVIE_LINES)
    num_duplicates = len(TABLES["movie_lines"]) - len(ids - {None}) - num_missing_ids
    quarantine_counts = table("quarantine/movie_lines").groupby("reason").copies.sum()
    assert quarantine_counts.to_dict() == {
        "no_id": num_missing_ids,
        "duplicate": num_duplicates,
    }


def test_final_model_is_fitted_on_dev_using_train_mean(folder, table, headlines):
    model = ModelStore(folder / "model").load()
    assert [factor.name for factor in model.tables] == [
        "item",
        "user",
        "genres",
        "date",
    ]
    assert (model.lam, model.n_rows()) == (headlines["final_lam"], headlines["n_dev"])
    assert model.mu == pytest.approx(table("train").rating.mean(), abs=1e-12)
    assert model.mu != pytest.approx(table("dev").rating.mean(), abs=1e-6)


def test_previews_have_six_and_ten_rows(table):
    assert list(table("report/input_preview").position) == list(range(1, 7))
    assert list(table("report/train_preview").position) == list(range(1, 11))


def test_top_users_and_bottom_titles_match_headline_metrics(table, headlines):
    for name, metric in [("top_users", "top_user"), ("bottom_titles", "bottom_title")]:
        mean_n = table(f"report/{name}").n.mean()
        assert headlines[f"{metric}_mean_n"] == pytest.approx(mean_n, abs=0.005)


def test_histogram_and_profile_counts_match_train_split(table, headlines):
    num_items = headlines["n_items"]
    num_users = headlines["n_users"]
    histogram_totals = table("report/effect_histograms").groupby("series").n.sum()
    assert histogram_totals.to_dict() == {
        "item_mean": num_items,
        "item_effect": num_items,
        "user_effect": num_users,
    }
    counts_by_grain = table("report/calendar_profiles").groupby("grain").n
    assert counts_by_grain.sum()["date"] == headlines["n_train"]
    histogram_totals = table("report/calendar_histograms").groupby("series").n.sum()
    assert histogram_totals.to_dict() == counts_by_grain.count().to_dict()


def test_report_rounds_rmse_to_five_decimal_places(table):
    curves = table("report/penalty_curves")
    leaderboard = table("report/leaderboard")
    assert (len(curves), list(leaderboard.position)) == (166, list(range(1, 10)))
    assert curves.rmse.equals(curves.rmse.round(5))
    tuned_rmse = leaderboard.dropna(subset="lam").set_index("model").rmse_test
    assert curves.groupby("model").rmse.min().to_dict() == tuned_rmse.to_dict()
