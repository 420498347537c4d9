"""Jobs for low-cost model serving: bucketed joins, SQL scoring and request routing."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions import calendar
from halfstar.functions.ratings import RATING_COLUMNS
from halfstar.operators.effects import EffectModel, join_effects
from halfstar.operators.factors import FINAL_STAGES, USER, Factor, HotLevels
from halfstar.operators.fitting import fit_effects
from halfstar.operators.joins import enrich
from halfstar.operators.screening import flag_known
from halfstar.plans.inputs import read_ratings_with_genres
from halfstar.sources.bucketed import BucketedTable, BucketedRows
from halfstar.sources.files import Location
from halfstar.sources.models import ModelStore
from halfstar.sources.scratch import resolve_output_folder
from halfstar.sources.tables import read_table, read_valid_ratings
from halfstar.sql import register_scoring


def write_bucketed_effects(
    model: EffectModel, factor: Factor, rows: BucketedRows, location: Location
) -> DataFrame:
    """Write a factor's effects with the same bucketing as the ``rows`` they will be joined to."""
    if factor.null_is_level:
        raise ValueError(f"buckets can't match the null level of {factor.name}")
    effects = model.tables[factor].selectExpr(
        factor.column, f"effect AS b_{factor.name}"
    )
    return BucketedTable(location, factor.column).replace_to_match(effects, rows)


def predict_bucketed(
    model: EffectModel, rows: BucketedRows, effects: DataFrame
) -> DataFrame:
    """Score the model's training rows, joining the bucketed ``effects`` without a shuffle.

    The bucketed join runs first because a shuffle for another stage would undo the bucketing.
    """
    other_effects = {
        f: table for f, table in model.tables.items() if f.column not in rows.hot.key
    }
    return model.add_up(
        join_effects(rows.lookup(effects), other_effects, HotLevels()), "zero"
    )


def history_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every historical rating with the four-effect model for error analysis.

    Only the user effects table is nearly as large as the history. Both are bucketed by user, so
    the history is written once and later runs join it to the user effects without a shuffle.
    """
    output = resolve_output_folder(spark, output_dir)
    table = BucketedTable(output / "ratings_by_user", USER.column)
    history = table.read_or_build(lambda: read_ratings_with_genres(spark, data_dir))
    model = ModelStore(output / "model").save(fit_effects(history.rows, FINAL_STAGES))
    effects = write_bucketed_effects(model, USER, history, output / "effects_by_user")
    return predict_bucketed(model, history, effects).select(*RATING_COLUMNS, "pred")


def score_requests_in_sql(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every request in Spark SQL using the stored four-effect model."""
    model = ModelStore(resolve_output_folder(spark, output_dir) / "model").load_or_fit(
        lambda: fit_effects(read_ratings_with_genres(spark, data_dir), FINAL_STAGES)
    )
    requests, movies = (
        read_table(spark, data_dir, name) for name in ("score_requests", "movies")
    )
    name = f"model_{uuid.uuid4().hex}"
    register_scoring(enrich(requests, movies, "genres"), model, name)
    return spark.sql(
        f"""SELECT request_id, rating_date(ts) AS date, rating_hour(ts) AS hour, pred, n_unseen
        FROM {name}_scores('zero')"""
    )


def route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag requests whose user, item and date each occur in the history; others need a fallback."""
    date = calendar.date(F.col("ts"))
    requests = read_table(spark, data_dir, "score_requests").withColumn("date", date)
    history = read_valid_ratings(spark, data_dir).withColumn("date", date)
    return flag_known(requests, history, ["date", "item_id", "user_id"]).drop("date")
