"""Test that bucketed lookups, Bloom filters and SQL functions match reference results at lower cost."""

import pytest

from halfstar.functions import calendar
from halfstar.operators import screening
from halfstar.operators.factors import ITEM, USER, Factor
from halfstar.operators.fitting import fit_effects
from halfstar.operators.joins import filter_known
from halfstar.operators.screening import BloomFilter, flag_known
from halfstar.plans.serving import write_bucketed_effects, predict_bucketed
from halfstar.sources.bucketed import BucketedTable
from halfstar.sources.files import Location
from halfstar.sources.scratch import materialize
from halfstar.sql import register_functions, register_model, register_scoring
from tests import odd_tables
from tests.brute_force import LEVELS, ReferenceModel, to_utc_datetime
from tests.support import assert_rows, create_df, get_query_plan, stop_at_commit

RATINGS = odd_tables.valid_ratings()


@pytest.fixture
def output(spark_without_broadcasts, tmp_path):
    return Location(spark_without_broadcasts, str(tmp_path))


def test_bucketed_user_effect_lookup_avoids_shuffle(
    spark_without_broadcasts, output, traffic
):
    non_bot_ratings = [row for row in RATINGS if row[0] != odd_tables.BOT]
    df = create_df(spark_without_broadcasts, non_bot_ratings)
    model = fit_effects(df, [USER])
    history = BucketedTable(output / "r", "user_id").replace(df)
    predictions_df = predict_bucketed(
        model, history, write_bucketed_effects(model, USER, history, output / "e")
    )
    assert "Exchange" in get_query_plan(model.predict(df))
    assert "SortMergeJoin" in get_query_plan(
        predictions_df
    ) and "Exchange" not in get_query_plan(predictions_df)
    with traffic() as metrics:
        actual = predictions_df.select(*df.columns, "pred").toArrow()
    assert metrics.shuffled == 0
    reference_model = ReferenceModel(non_bot_ratings, ["user"])
    assert_rows(
        actual, [(*row, reference_model.predict(row)) for row in non_bot_ratings]
    )


def test_hot_and_null_keys_are_stored_unbucketed(spark_without_broadcasts, output):
    ids_df = spark_without_broadcasts.range(9_000, numPartitions=6)
    skewed_df = ids_df.selectExpr(
        "CASE id % 3 WHEN 0 THEN 2 WHEN 1 THEN NULL ELSE id END AS key"
    )
    bucketed = BucketedTable(output / "rows", "key").replace(skewed_df)
    lookup_df = ids_df.selectExpr("id AS key", "-id AS value")
    joined_df = bucketed.lookup(
        BucketedTable(output / "values", "key").replace_to_match(lookup_df, bucketed)
    )
    assert bucketed.filed.count() == 2_999 and len(bucketed.apart.inputFiles()) == 6
    assert "hashpartitioning" not in get_query_plan(joined_df)
    assert joined_df.selectExpr("count(*)", "count_if(value = -key)").first() == (
        9_000,
        6_000,
    )
    assert get_query_plan(bucketed.lookup(lookup_df)).count("hashpartitioning") == 1


def test_bucketing_survives_catalog_drop_and_interrupted_write(
    spark_without_broadcasts, output
):
    spark = spark_without_broadcasts
    location = output / "it's 100% odd"
    BucketedTable(location, "id").replace(spark.range(500), count=3)
    with stop_at_commit("/snapshot/"):
        BucketedTable(location, "id").replace(spark.range(100), count=2)
    spark.sql(f"DROP TABLE {(location / '_log/00000000.json').read_json()['table']}")
    bucketed = BucketedTable(location, "id").read_or_build(pytest.fail)
    assert_rows(bucketed.rows, zip(range(500)))
    assert len(bucketed.rows.inputFiles()) == 3
    assert "Exchange" not in get_query_plan(bucketed.rows.groupBy("id").count())


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BloomFilter.of(spark.range(-20_000, 0), "id")
    df = spark.range(-20_000, 100_000).selectExpr("int(id) AS id", "true AS passes")
    candidates_df = bloom.screen(df, "passes").filter("passes")
    true_positives, false_positives = candidates_df.selectExpr(
        "count_if(id < 0)", "count_if(id >= 0)"
    ).first()
    assert true_positives == 20_000 and 0 < false_positives < 1_000


def test_flag_known_removes_false_positives_from_saturated_filter(spark, monkeypatch):
    monkeypatch.setattr(screening, "MAX_BLOCKS", 1)
    df = create_df(spark, zip([None, *range(900)]), "id BIGINT")
    flagged_df = flag_known(df, df.filter("id IS NULL OR id % 2 = 0"), ["id"])
    assert_rows(flagged_df, [(None, False), *((i, i % 2 == 0) for i in range(900))])


def test_bloom_prefilter_reduces_shuffle_when_most_keys_are_unknown(
    spark_without_broadcasts, traffic
):
    spark_range = spark_without_broadcasts.range
    keys = ["user_id", "item_id"]
    columns = (
        "xxhash64(id) AS user_id",
        "id % 500 AS item_id",
        "xxhash64(-id) AS request_id",
    )
    df, known_df = (
        materialize(spark_range(n).selectExpr(*columns)) for n in (200_000, 4_000)
    )
    with traffic() as baseline_metrics:
        expected = filter_known(df, known_df, keys).collect()
    with traffic() as bloom_metrics:
        flagged = flag_known(df, known_df, keys).toArrow()
    assert len(flagged) == 200_000 and len(expected) == 4_000
    assert_rows(flagged.filter(flagged["known"]).drop_columns("known"), expected)
    assert bloom_metrics.shuffled < baseline_metrics.shuffled / 5


def test_sql_calendar_functions_match_reference(spark):
    register_functions(spark)
    rows = [*RATINGS[::9], (0, 0, 0.0, -1), (0, 0, 5.5, 1_720_000_000)]
    grains = [*calendar.GRAINS]
    actual_df = spark.sql(
        f"""SELECT {", ".join(f"rating_{grain}(ts) AS {grain}" for grain in grains)},
            rating_hour(wall_clock(ts, 'America/New_York')) AS eastern_hour,
            rating_instant(ts) AS instant, on_scale(rating) AS usable
        FROM {{rows}}""",
        rows=create_df(spark, [*rows, (None,) * 4]),
    )
    level_fns = [LEVELS[grain] for grain in [*grains, "eastern_hour"]]
    expected = [
        (*(fn(row) for fn in level_fns), to_utc_datetime(row[3]), 0.5 <= row[2] <= 5)
        for row in rows
    ]
    assert_rows(actual_df, [*expected, (None,) * 9])


def test_penalty_functions(spark):
    register_functions(spark)
    actual_df = spark.sql(
        """SELECT penalty_label(lam) AS label, shrink(6, 2, lam) AS effect,
            reported_error(root_mean(lam, 3)) AS error, root_mean(lam, 0) AS without_rows
        FROM penalty_grid(4, 4.2, 0.1)"""
    )
    grid = {"4": 4.0, "4.1": 4.1, "4.2": 4.2}.items()
    assert_rows(
        actual_df,
        [
            (label, 6 / (2 + lam), round((lam / 3) ** 0.5, 5), None)
            for label, lam in grid
        ],
    )


def test_sql_predictions_match_model_without_python_udfs(spark):
    eastern_hour = Factor("hour", "hour", zone="America/New_York")
    model = fit_effects(create_df(spark, RATINGS), [ITEM, USER, eastern_hour])
    reference_model = ReferenceModel(RATINGS, ["item", "user", "eastern_hour"])
    requests = [*RATINGS[:40], (-7, 1, 0, 0)]
    register_scoring(create_df(spark, requests), model, "trial")
    queries = [
        "SELECT trial_prediction(user_id, item_id, NULL, ts) AS pred FROM trial_rows",
        "SELECT pred FROM trial_scores('zero')",
    ]
    for actual_df in map(spark.sql, queries):
        assert "Python" not in get_query_plan(actual_df)
        assert_rows(actual_df, zip(map(reference_model.predict, requests)))
    unscored_df = spark.sql(
        "SELECT user_id, n_unseen FROM trial_scores('null') WHERE pred IS NULL"
    )
    assert_rows(unscored_df, [(-7, 1)])
    with pytest.raises(ValueError, match="identifier"):
        register_model(spark, model, "no name")
