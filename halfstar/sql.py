"""Expose the library's formulas and fitted models as Spark SQL functions.

Spark inlines the function bodies into the calling query, so they add no runtime overhead.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.calendar import (
    GRAINS,
    MAX_UNIX_SECONDS,
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
)
from halfstar.functions.literals import double
from halfstar.functions.metrics import ERROR_DECIMALS
from halfstar.functions.ratings import MAX_RATING, MIN_RATING
from halfstar.operators.effects import EffectModel
from halfstar.operators.factors import Factor

_TS_IN_RANGE_OR_NULL = (
    f"if(ts >= -{MAX_UNIX_SECONDS} AND ts <= {MAX_UNIX_SECONDS}, ts, NULL)"
)

# Maps each signature to its body. Order matters: a function may call those defined before it.
FUNCTIONS = {
    "rating_instant(ts BIGINT) RETURNS TIMESTAMP_NTZ": (
        f"timestampadd(SECOND, {_TS_IN_RANGE_OR_NULL}, TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    ),
    "wall_clock(ts BIGINT, zone_id STRING) RETURNS BIGINT": (
        f"unix_seconds(from_utc_timestamp(timestamp_seconds({_TS_IN_RANGE_OR_NULL}), zone_id))"
    ),
    "rating_date(ts BIGINT) RETURNS DATE": (
        f"date_from_unix_date(try_cast(floor(ts / {SECONDS_PER_DAY}) AS INT))"
    ),
    "rating_year(ts BIGINT) RETURNS INT": "year(rating_date(ts))",
    "rating_month(ts BIGINT) RETURNS INT": "month(rating_date(ts))",
    "rating_week(ts BIGINT) RETURNS INT": "int(dayofyear(rating_date(ts)) DIV 7 + 1)",
    "rating_weekday(ts BIGINT) RETURNS INT": "dayofweek(rating_date(ts))",
    "rating_hour(ts BIGINT) RETURNS INT": (
        f"int(pmod(ts, {SECONDS_PER_DAY}) DIV {SECONDS_PER_HOUR})"
    ),
    "on_scale(rating DOUBLE) RETURNS BOOLEAN": (
        f"rating >= {double(MIN_RATING)} AND rating <= {double(MAX_RATING)}"
    ),
    "shrink(resid_sum DOUBLE, n BIGINT, lam DOUBLE) RETURNS DOUBLE": "resid_sum / (n + lam)",
    "root_mean(squares DOUBLE, n BIGINT) RETURNS DOUBLE": "sqrt(try_divide(squares, n))",
    "reported_error(error DOUBLE) RETURNS DOUBLE": f"bround(error, {ERROR_DECIMALS})",
    "penalty_label(lam DOUBLE) RETURNS STRING": (
        r"coalesce(regexp_replace(string(lam), r'\.0$', ''), '')"
    ),
    "penalty_grid(lowest DOUBLE, highest DOUBLE, step DOUBLE) RETURNS TABLE (lam DOUBLE)": """
        SELECT round(lowest + i * step, 10)
        FROM (SELECT explode(sequence(0, int(round((highest - lowest) / step)))) AS i)""",
}


def register_functions(spark: SparkSession) -> None:
    """Register all ``FUNCTIONS`` in this session. None depends on the session time zone."""
    for signature, body in FUNCTIONS.items():
        _create_temp_function(spark, signature, body)


def register_model(spark: SparkSession, model: EffectModel, name: str) -> None:
    """Register ``<name>_prediction(user_id, item_id, genres, ts)``. Unseen levels contribute 0.

    Each stage gets a view ``<name>_<factor>`` and a function ``<name>_<factor>_effect(level)``.
    """
    if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
        raise ValueError(f"a model's name must be a plain SQL identifier, not {name!r}")
    register_functions(spark)
    terms = [double(model.mu)]
    for factor, effects_df in model.tables.items():
        view = f"{name}_{factor.name}"
        effects_df.selectExpr(
            f"{factor.column} AS level", "n", "effect"
        ).createOrReplaceTempView(view)
        signature = f"{view}_effect(wanted {dict(effects_df.dtypes)[factor.column]}) RETURNS DOUBLE"
        effect_sql = f"SELECT max(effect) FROM {view} WHERE {_level_predicate(factor, view, 'wanted')}"
        _create_temp_function(spark, signature, f"({effect_sql})")
        terms.append(f"coalesce({view}_effect({_level_sql(factor)}), 0D)")
    parameters = "user_id BIGINT, item_id BIGINT, genres STRING, ts BIGINT"
    _create_temp_function(
        spark, f"{name}_prediction({parameters}) RETURNS DOUBLE", " + ".join(terms)
    )


def register_scoring(df: DataFrame, model: EffectModel, name: str) -> None:
    """Call :func:`register_model` and register the table function ``<name>_scores(on_unseen)``.

    The table function returns ``df`` with ``pred`` and ``n_unseen`` added. An unseen level
    contributes 0 if ``on_unseen`` is 'zero'; otherwise the prediction is null. Prefer this for
    large tables: it uses regular joins, so adaptive query execution can handle skewed keys.
    """
    register_model(df.sparkSession, model, name)
    df.createOrReplaceTempView(f"{name}_rows")
    level_exprs = []
    joins = []
    terms = [double(model.mu)]
    unseen_flags = []
    for factor in model.tables:
        view = f"{name}_{factor.name}"
        level_exprs.append(f"{_level_sql(factor)} AS {view}_level")
        joins.append(
            f"LEFT JOIN {view} ON {_level_predicate(factor, view, f'{view}_level')}"
        )
        terms.append(f"coalesce({view}.effect, if(on_unseen = 'zero', 0D, NULL))")
        unseen_flags.append(f"int({view}.effect IS NULL)")
    body = f"""SELECT asked.given.*, {" + ".join(terms)} AS pred, {" + ".join(unseen_flags)} AS n_unseen
        FROM (SELECT struct(*) AS given, {", ".join(level_exprs)} FROM {name}_rows) AS asked
        {" ".join(joins)}"""
    _create_temp_function(
        df.sparkSession, f"{name}_scores(on_unseen STRING) RETURNS TABLE", body
    )


def _level_sql(factor: Factor) -> str:
    if factor.column not in GRAINS:
        return factor.column
    local_ts = "ts" if factor.zone == "UTC" else f"wall_clock(ts, {factor.zone!r})"
    return f"rating_{factor.column}({local_ts})"


def _level_predicate(factor: Factor, view: str, value: str) -> str:
    return f"{view}.level {'<=>' if factor.null_is_level else '='} {value}"


def _create_temp_function(spark: SparkSession, signature: str, body: str) -> None:
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
