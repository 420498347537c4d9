"""Tests that resumed or rerun batch jobs produce the same tables as an uninterrupted run."""

import pytest

from halfstar.errors import DataCheckError
from halfstar.operators.factors import BASELINE_STAGES
from halfstar.operators.fitting import fit_effects
from halfstar.plans import releases, scoring, study, tuning
from halfstar.sources import archive
from halfstar.sources.archive import Archive
from halfstar.sources.models import ModelStore
from tests import brute_force, odd_tables
from tests.support import (
    assert_rows,
    create_df,
    stop_at_commit,
    write_tables,
)


def list_delta_commits(folder):
    return {path.relative_to(folder) for path in folder.rglob("0000*.json")}


def test_study_resume_rejects_changed_settings_or_inputs(spark, output, tmp_path):
    input_paths = [tmp_path / "ratings.dat", tmp_path / "movies.dat"]
    for path in input_paths:
        path.write_text("1::2::3::4\n")
    raw_archive = Archive(spark, *map(str, input_paths))
    study.Study(raw_archive, output)
    study.Study(raw_archive, output)
    for overrides in [
        {"holdout_seed": 2},
        {"zone": "Asia/Tokyo"},
        {"staged_grid": (5.0,)},
    ]:
        with pytest.raises(ValueError, match="other settings"):
            study.Study(raw_archive, output, study.StudySettings(**overrides))
    input_paths[1].write_text("1::Another Title::A\n")
    with pytest.raises(ValueError, match="other inputs"):
        study.Study(raw_archive, output)


def test_candidate_is_promoted_only_after_comparison_is_committed(
    spark, output, tmp_path
):
    day = odd_tables.SECONDS_PER_DAY
    feed = [
        (i, i % 5, 9, 1.0, i * day, brute_force.to_utc_datetime(i * day))
        for i in range(20)
    ]
    history = [(user, 1, 4.0, 0) for user in range(5)]
    data_dir = write_tables(
        spark, tmp_path / "tables", ratings=history, rating_feed=feed * 2
    )
    with stop_at_commit("/comparison/"):
        releases.retrain_and_promote(spark, data_dir, output.path)
    assert releases.load_production_model(output).n_rows() == 5
    comparison_df = releases.retrain_and_promote(spark, data_dir, output.path)
    assert_rows(
        comparison_df.drop("rmse"),
        [("current", 5, 4.0, 7, 7, False), ("candidate", 18, 33 / 18, 7, 7, True)],
    )
    assert releases.load_production_model(output).n_rows() == 18


def test_validation_rejects_model_trained_on_different_data(spark, odd_dir, output):
    ModelStore(output / "model").save(
        fit_effects(create_df(spark, [(1, 1, 3.0, 0)]), BASELINE_STAGES)
    )
    with pytest.raises(DataCheckError, match="without an effect"):
        scoring.validate_final_model(spark, odd_dir, output.path)
