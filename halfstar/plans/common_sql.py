"""Shared DuckDB SQL fragments for the reference queries in the ``*_sql`` modules.

The queries use naive implementations, such as one window per stratum and one fit per penalty, and
share no logic with the Spark code. Tests compare the results of the two.
"""

from __future__ import annotations

from collections.abc import Sequence

VALID_RATING_PREDICATE = "user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL AND rating BETWEEN 0.5 AND 5"
UTC_TIME = "make_timestamp(ts * 1000000)"

TWO_STAGES = ("item", "user")
FOUR_STAGES = ("item", "user", "genres", "date")
FIVE_STAGES = (*FOUR_STAGES, "hour")
GRAINS = ("date", "year", "month", "week", "weekday", "hour")

NO_PENALTY = "SELECT 0::DOUBLE AS lam"
PENALTY_FIVE = "SELECT 5::DOUBLE AS lam"
WIDE_GRID = "SELECT range / 4 AS lam FROM range(41)"
NARROW_GRID = "SELECT range / 10 AS lam FROM range(40, 61)"


def build_query(*fragments: str) -> str:
    """Build a query from CTEs followed by a final SELECT."""
    return "WITH " + ",\n".join(fragments[:-1]) + "\n" + fragments[-1]


def union(queries) -> str:
    return "\nUNION ALL BY NAME\n".join(f"({query})" for query in queries)


def rmse(error_expr: str) -> str:
    return f"CASE WHEN count({error_expr}) = count(*) THEN sqrt(avg(pow({error_expr}, 2))) END"


def calendar_columns(ts_expr: str = UTC_TIME) -> str:
    return f"""({ts_expr})::DATE AS date, year({ts_expr}) AS year, month({ts_expr}) AS month,
        dayofyear({ts_expr}) // 7 + 1 AS week, dayofweek({ts_expr}) + 1 AS weekday,
        hour({ts_expr}) AS hour"""


def level_column(factor: str) -> str:
    return f"{factor}_id" if factor in TWO_STAGES else factor


RATED = f"""rated AS (
    SELECT user_id, item_id, rating, ts, title, genres, {calendar_columns()}
    FROM ratings LEFT JOIN movies USING (item_id) WHERE {VALID_RATING_PREDICATE})"""

EVENTS = f"events AS (SELECT DISTINCT *, {UTC_TIME}::DATE AS date FROM rating_feed WHERE {VALID_RATING_PREDICATE})"

TAGS = """tags AS (
    SELECT DISTINCT item_id, lower(trim(piece, ' ')) AS tag
    FROM (SELECT item_id, unnest(string_split(genres, '|')) AS piece FROM movies)
    WHERE trim(piece, ' ') != '')"""


def stratified_sample_sql(
    cte_name: str,
    source_table: str,
    seed: int,
    denominator: int,
    key_cols: str = "user_id, item_id, ts",
) -> str:
    """Build a CTE that adds ``stratum`` and flags 1/``denominator`` of each stratum as ``held``."""
    stratum_expr = " + ".join(
        f"(rating > q[{i + 1}] AND q[{i + 1}] > q[{i}])::INT" for i in (1, 2, 3)
    )
    return f"""{cte_name} AS (
    SELECT *, row_number() OVER (
            PARTITION BY stratum ORDER BY md5(concat_ws('|', {seed}, {key_cols})), rating
        ) <= ceil(count(*) OVER (PARTITION BY stratum) / {denominator}) AS held
    FROM (
        SELECT * EXCLUDE (q), {stratum_expr} AS stratum
        FROM (SELECT *, (SELECT quantile_cont(rating, [0, 0.25, 0.5, 0.75]) FROM {source_table}) AS q
              FROM {source_table})))"""


def holdout(denominator: int = 10) -> str:
    """Build CTEs that split ``rated`` into ``dev`` and ``validation``."""
    return f"""{stratified_sample_sql("outer_draw", "rated", 1, denominator)},
outer_split AS (
    SELECT *,
        user_id NOT IN (SELECT user_id FROM outer_draw WHERE NOT held) AS new_user,
        item_id NOT IN (SELECT item_id FROM outer_draw WHERE NOT held) AS new_item
    FROM outer_draw),
holdout AS (
    SELECT *, if(held AND NOT new_user AND NOT new_item, 'validation', 'dev') AS split
    FROM outer_split),
dev AS (SELECT * EXCLUDE (stratum, held, split) FROM holdout WHERE split = 'dev'),
validation AS (FROM holdout WHERE split = 'validation')"""


def splits(outer_denominator: int = 10, inner_denominator: int = 10) -> str:
    """Build CTEs for ``dev`` and ``validation``, then split ``dev`` into ``train`` and ``test``."""
    return f"""{holdout(outer_denominator)},
{stratified_sample_sql("inner_draw", "dev", 10221, inner_denominator)},
tuning AS (
    SELECT *, CASE
        WHEN NOT held THEN 'train'
        WHEN user_id IN (SELECT user_id FROM inner_draw WHERE NOT held)
            AND item_id IN (SELECT item_id FROM inner_draw WHERE NOT held)
            AND date IN (SELECT date FROM inner_draw WHERE NOT held) THEN 'test'
        ELSE 'dropped' END AS split
    FROM inner_draw),
train AS (FROM tuning WHERE split = 'train'),
test AS (FROM tuning WHERE split = 'test')"""


HOLDOUT = holdout()
SPLITS = splits()


def fit(
    model: str,
    source_table: str,
    factors: Sequence[str],
    penalties_sql: str = PENALTY_FIVE,
    mean_of: str | None = None,
) -> str:
    """Build a ``<model>`` CTE of ``(lam, mu)`` and a ``<model>_<factor>`` effects CTE per stage.

    ``<model>_<k>`` holds the training rows, once per penalty, with the ``residual`` after k stages.
    """
    ctes = [
        f"{model} AS (SELECT lam, (SELECT avg(rating) FROM {mean_of or source_table}) AS mu"
        f" FROM ({penalties_sql}))",
        f"{model}_0 AS (SELECT *, rating - mu AS residual FROM {source_table}, {model})",
    ]
    for k, factor in enumerate(factors):
        level_col = level_column(factor)
        ctes.append(f"""{model}_{factor} AS (
    SELECT lam, {level_col} AS level, count(*) AS n, sum(residual) / (count(*) + lam) AS effect
    FROM {model}_{k} GROUP BY lam, {level_col}),
{model}_{k + 1} AS (
    SELECT r.* REPLACE (residual - effect AS residual)
    FROM {model}_{k} r JOIN {model}_{factor} s
        ON r.lam = s.lam AND r.{level_col} IS NOT DISTINCT FROM s.level)""")
    return ",\n".join(ctes)


def score(cte_name: str, model: str, source_table: str, factors: Sequence[str]) -> str:
    """Build a CTE that scores ``source_table`` once per penalty.

    Adds the columns ``lam``, ``mu``, ``b_<factor>``, ``unseen`` and ``pred``.
    """
    joins = "".join(
        f"\n    LEFT JOIN {model}_{f} s_{f}"
        f" ON r.lam = s_{f}.lam AND r.{level_column(f)} IS NOT DISTINCT FROM s_{f}.level"
        for f in factors
    )
    return f"""{cte_name} AS (
    SELECT r.*, {", ".join(f"s_{f}.effect AS b_{f}" for f in factors)},
        {" + ".join(f"(s_{f}.effect IS NULL)::INT" for f in factors)} AS unseen,
        mu + {" + ".join(f"coalesce(s_{f}.effect, 0)" for f in factors)} AS pred
    FROM (FROM {source_table}, {model}) r{joins})"""
