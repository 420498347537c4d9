"""Equivalent DuckDB SQL for the jobs in :mod:`halfstar.plans.penalties`."""

from halfstar.plans.common_sql import (
    FOUR_STAGES,
    RATED,
    SPLITS,
    TWO_STAGES,
    UTC_TIME,
    WIDE_GRID,
    level_column,
    build_query,
    union,
)
from halfstar.plans.tuning_sql import LEADERBOARD_CTES

# Number of refinement passes for the maximum-likelihood penalty, each on a 1,000x finer grid.
_REFINEMENTS = 4


def _stage(k: int, factor: str) -> str:
    """Build CTEs that fit ``effects_<k>`` on the residuals ``left_<k>`` and compute the next."""
    level = level_column(factor)
    q = "sum(squares - squared_sums / (n + lam))"
    ctes = [f"""sums_{k} AS (
            SELECT {level} AS level, count(*) AS n, sum(r) AS s, sum(r * r) AS squares
            FROM left_{k} WHERE split = 'train' GROUP BY {level}),
        sizes_{k} AS (
            SELECT n, count(*) AS levels, sum(s * s) AS squared_sums, sum(squares) AS squares
            FROM sums_{k} GROUP BY n),
        best_{k}_0 AS (
            SELECT lam FROM sizes_{k}, (SELECT pow(10, range / 100) AS lam FROM range(-200, 501))
            GROUP BY lam ORDER BY round(
                ln(greatest({q}, 1e-300)) + sum(levels * ln(1 + n / lam)) / sum(levels * n), 11
            ), lam DESC LIMIT 1)"""]
    for step in range(1, _REFINEMENTS + 1):
        ctes.append(
            f"""best_{k}_{step} AS (SELECT coalesce(max(lam), 0.01) AS lam FROM (
            SELECT lam FROM sizes_{k}, (
                SELECT DISTINCT least(lam * pow(10, range / 1e{2 + 3 * step}), 1e5) AS lam
                FROM best_{k}_{step - 1}, range(-1000, 1001))
            WHERE lam >= 0.01 GROUP BY lam
            HAVING sum(levels * n) * sum(lam * squared_sums / pow(n + lam, 2))
                <= {q} * sum(levels * n / (n + lam)) * (1 + 1e-14)))"""
        )
    ctes.append(
        f"""effects_{k} AS (
            SELECT level, n, lam, s / (n + lam) AS effect,
                sum(squares - s * s / (n + lam)) OVER () / sum(n) OVER () AS noise_var
            FROM sums_{k}, best_{k}_{_REFINEMENTS}),
        left_{k + 1} AS (
            SELECT earlier.* REPLACE (r - effect AS r)
            FROM left_{k} earlier JOIN effects_{k} ON {level} IS NOT DISTINCT FROM level)"""
    )
    return ",\n".join(ctes)


_ESTIMATES = union(
    f"""SELECT '{factor}' AS factor, count(*) AS n_levels, lam, noise_var,
        avg(sqrt(noise_var / (n + lam))) AS mean_std_error
    FROM effects_{k} GROUP BY lam, noise_var""" for k, factor in enumerate(FOUR_STAGES)
)

ESTIMATE_PENALTIES = build_query(
    RATED,
    SPLITS,
    LEADERBOARD_CTES,
    "left_0 AS (SELECT *, rating - (SELECT avg(rating) FROM train) AS r FROM tuning)",
    *(_stage(k, factor) for k, factor in enumerate(FOUR_STAGES)),
    f"""SELECT *, (SELECT sqrt(avg(r * r)) FROM left_4 WHERE split = 'test') AS rmse,
        (SELECT rmse_test FROM board WHERE model = 'reg_date') AS grid_rmse
    FROM ({_ESTIMATES}) WHERE EXISTS (FROM test)""",
)


def _join_stage_effect_sql(k: int, factor: str) -> str:
    """Build a CTE that adds a stage's effect and its variance to the requests in ``asked_<k>``."""
    return f"""asked_{k + 1} AS (
        SELECT earlier.* REPLACE (
            pred + coalesce(effect, 0) AS pred,
            doubt + noise / (coalesce(n, 0) + penalty) AS doubt)
        FROM asked_{k} earlier
        LEFT JOIN effects_{k} ON {level_column(factor)} IS NOT DISTINCT FROM level,
            (SELECT max(noise_var) AS noise, max(lam) AS penalty FROM effects_{k}))"""


_NOISE_VARIANCE = "(SELECT max(noise_var) FROM effects_3)" + "".join(
    f" / (SELECT 1 - sum(n / (n + lam)) / sum(n) FROM effects_{k})" for k in range(3)
)

# Z-score for a two-sided 95% interval of a normal distribution.
_Z_95 = "1.959963984540054::DOUBLE"

PREDICTION_INTERVALS = build_query(
    RATED,
    "left_0 AS (SELECT *, 'train' AS split, rating - avg(rating) OVER () AS r FROM rated)",
    *(_stage(k, factor) for k, factor in enumerate(FOUR_STAGES)),
    f"""asked_0 AS (
        SELECT request_id, user_id, item_id, genres, {UTC_TIME}::DATE AS date,
            (SELECT avg(rating) FROM rated) AS pred, 0::DOUBLE AS doubt
        FROM score_requests LEFT JOIN movies USING (item_id))""",
    *(_join_stage_effect_sql(k, factor) for k, factor in enumerate(FOUR_STAGES)),
    f"""SELECT request_id, pred, sqrt(doubt) AS std_error,
        pred - margin AS low, pred + margin AS high
    FROM (SELECT *, {_Z_95} * sqrt(doubt + {_NOISE_VARIANCE}) AS margin FROM asked_4)""",
)

_LOO_CURVES = union(f"""SELECT 'reg_{factor}' AS model, lam, count(rating) AS n,
        sqrt(avg(pow(rating - mu - if(m = 0, 0, (rest - m * mu) / (m + lam)), 2))) AS rmse
    FROM ({WIDE_GRID}) LEFT JOIN (
        SELECT rating, (sum(rating) OVER () - rating) / nullif(count(*) OVER () - 1, 0) AS mu,
            count(*) OVER alike - 1 AS m, sum(rating) OVER alike - rating AS rest
        FROM rated WINDOW alike AS (PARTITION BY {factor}_id)) ON true
    GROUP BY lam""" for factor in ("item", "user"))

LEAVE_ONE_OUT_ERRORS = build_query(
    RATED,
    f"""SELECT *, rmse IS NOT NULL
        AND row_number() OVER (PARTITION BY model ORDER BY round(rmse, 9), lam) = 1 AS is_best
    FROM ({_LOO_CURVES})""",
)

_LOO_PREDICTION_COLUMNS = ",\n".join(
    f"""{f}_lam AS reg_{f}_lam, mu + if(count(*) OVER same_{f} = 1, 0,
        (sum(rating) OVER same_{f} - rating - (count(*) OVER same_{f} - 1) * mu)
            / (count(*) OVER same_{f} - 1 + {f}_lam)) AS reg_{f}_pred"""
    for f in TWO_STAGES
)

LEAVE_ONE_OUT_PREDICTIONS = build_query(
    RATED,
    f"""best AS (
        SELECT model, first(lam ORDER BY round(rmse, 9), lam) AS lam
        FROM ({_LOO_CURVES}) WHERE rmse IS NOT NULL GROUP BY model)""",
    """left_out AS (
        SELECT *, (sum(rating) OVER () - rating) / nullif(count(*) OVER () - 1, 0) AS mu,
            (SELECT lam FROM best WHERE model = 'reg_item') AS item_lam,
            (SELECT lam FROM best WHERE model = 'reg_user') AS user_lam
        FROM rated)""",
    f"""SELECT user_id, item_id, rating, ts, {_LOO_PREDICTION_COLUMNS} FROM left_out
    WINDOW same_item AS (PARTITION BY item_id), same_user AS (PARTITION BY user_id)""",
)
