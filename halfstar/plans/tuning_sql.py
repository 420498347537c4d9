"""DuckDB reference queries for the jobs in :mod:`halfstar.plans.tuning`."""

from itertools import permutations

from halfstar.plans.common_sql import (
    FIVE_STAGES,
    FOUR_STAGES,
    GRAINS,
    NARROW_GRID,
    NO_PENALTY,
    RATED,
    SPLITS,
    TWO_STAGES,
    WIDE_GRID,
    fit,
    level_column,
    rmse,
    score,
    build_query,
    union,
)


def _penalty_curve_sql(model: str, fit_cte: str, factors) -> str:
    residual_sql = " - ".join(["rating - mu", *(f"b_{factor}" for factor in factors)])
    return f"""SELECT '{model}' AS model, lam, rmse FROM {fit_cte} LEFT JOIN (
        SELECT lam, {rmse(residual_sql)} AS rmse FROM {fit_cte}_test GROUP BY lam) USING (lam)"""


def _fit_and_score_sql(model: str, factors, *penalties: str) -> str:
    score_sql = score(f"{model}_test", model, "test", factors)
    return f"{fit(model, 'train', factors, *penalties)},\n{score_sql}"


_STAGED_MODELS = ("reg_item_user", "reg_genres", "reg_date", "reg_hour")
_PLAIN_PREDICTIONS = {
    "mean": "mu",
    "item": "mu + b_item",
    "user": "mu + effect",
    "item_user": "mu + b_item + effect",
    "item_then_user": "pred",
}
_PLAIN_ERRORS = union(
    f"""SELECT '{model}' AS model, count(*) AS n, {rmse(f"rating - ({pred})")} AS rmse
    FROM plain_test
        JOIN (SELECT level, effect FROM by_user_user WHERE lam = 0) ON user_id = level"""
    for model, pred in _PLAIN_PREDICTIONS.items()
)
_SINGLE_CURVES = union(
    _penalty_curve_sql(f"reg_{factor}", f"by_{factor}", [factor])
    for factor in TWO_STAGES
)
_STAGED_CURVES = union(
    _penalty_curve_sql(model, "staged", FIVE_STAGES[:n_stages])
    for n_stages, model in enumerate(_STAGED_MODELS, start=2)
)


def leaderboard_ctes(single_grid: str, staged_grid: str) -> str:
    """Build the penalty curve and leaderboard (``board``) CTEs from ``train`` and ``test``."""
    return f"""{_fit_and_score_sql("by_item", ["item"], single_grid)},
{_fit_and_score_sql("by_user", ["user"], single_grid)},
{_fit_and_score_sql("plain", TWO_STAGES, NO_PENALTY)},
{_fit_and_score_sql("staged", FIVE_STAGES, staged_grid)},
plain_errors AS ({_PLAIN_ERRORS}),
single_curves AS ({_SINGLE_CURVES}),
staged_curves AS ({_STAGED_CURVES}),
curves AS (FROM single_curves UNION ALL FROM staged_curves),
board AS (
    SELECT position, model, n_effects, if(rmse IS NULL, NULL, lam) AS lam, rmse AS rmse_test
    FROM (FROM curves UNION ALL BY NAME FROM plain_errors) JOIN (VALUES
        (1, 'item', 1), (2, 'user', 1), (3, 'item_user', 2), (4, 'reg_item', 1), (5, 'reg_user', 1),
        (6, 'reg_item_user', 2), (7, 'reg_genres', 3), (8, 'reg_date', 4), (9, 'reg_hour', 5)
    ) AS models (position, model, n_effects) USING (model)
    QUALIFY row_number() OVER (PARTITION BY model ORDER BY rmse, lam) = 1)"""


LEADERBOARD_CTES = leaderboard_ctes(WIDE_GRID, NARROW_GRID)

UNREGULARIZED_MODEL_ERRORS = build_query(
    RATED, SPLITS, LEADERBOARD_CTES, "FROM plain_errors"
)

SWEEP_SINGLE_EFFECTS = build_query(
    RATED, SPLITS, LEADERBOARD_CTES, "FROM single_curves"
)

SWEEP_STAGED_EFFECTS = build_query(
    RATED, SPLITS, LEADERBOARD_CTES, "FROM staged_curves"
)

MODEL_LEADERBOARD = build_query(
    RATED,
    SPLITS,
    LEADERBOARD_CTES,
    """SELECT position, model, lam, coalesce(format('{:g}', lam), '') AS lam_label, rmse_test
    FROM board""",
)

SELECT_MODEL = build_query(
    RATED,
    SPLITS,
    LEADERBOARD_CTES,
    """SELECT model, n_effects, lam, rmse_test, min(rmse_test) OVER () AS best_rmse
    FROM board QUALIFY rmse_test <= best_rmse + 0.001
    ORDER BY n_effects, round(rmse_test, 9), position LIMIT 1""",
)

# The fitted effect tables summed by each of the nine models.
_STAGE_TABLES_BY_MODEL = {
    "item": ["by_item_item"],
    "user": ["by_user_user"],
    "item_user": ["by_item_item", "by_user_user"],
    "reg_item": ["by_item_item"],
    "reg_user": ["by_user_user"],
    **{
        model: [f"staged_{factor}" for factor in FIVE_STAGES[:n_stages]]
        for n_stages, model in enumerate(_STAGED_MODELS, start=2)
    },
}


def _best_stage_sql(model: str, table: str) -> str:
    return f"""FROM {table} WHERE lam = (
        SELECT coalesce(lam, 0) FROM board WHERE model = '{model}' AND rmse_test IS NOT NULL)"""


def _prediction_sql(model: str) -> str:
    effect_subqueries = [
        f"""(SELECT effect {_best_stage_sql(model, table)}
            AND level IS NOT DISTINCT FROM test.{level_column(table.split("_")[-1])})"""
        for table in _STAGE_TABLES_BY_MODEL[model]
    ]
    return f'(SELECT avg(rating) FROM train) + {" + ".join(effect_subqueries)} AS "{model}"'


LEADERBOARD_EFFECTS = build_query(
    RATED,
    SPLITS,
    LEADERBOARD_CTES,
    union(
        f"""SELECT '{model}' AS model, lam, '{table.split("_")[-1]}' AS factor,
            level::VARCHAR AS level, n, effect {_best_stage_sql(model, table)}"""
        for model, tables in _STAGE_TABLES_BY_MODEL.items()
        for table in tables
    ),
)

LEADERBOARD_PREDICTIONS = build_query(
    RATED,
    SPLITS,
    LEADERBOARD_CTES,
    f"SELECT user_id, item_id, rating, ts, {', '.join(map(_prediction_sql, _STAGE_TABLES_BY_MODEL))} FROM test",
)

TUNE_ALL_MODELS = build_query(
    RATED,
    SPLITS,
    LEADERBOARD_CTES,
    """SELECT *, rmse IS NOT NULL
        AND row_number() OVER (PARTITION BY model ORDER BY rmse, lam) = 1 AS is_best
    FROM curves""",
)

SEPARATE_LAMBDA_GRID = build_query(
    RATED,
    SPLITS,
    _fit_and_score_sql("whole", ["item"], "SELECT range AS lam FROM range(11)"),
    """users AS (
        SELECT lam, user_id, sum(residual) AS resid_sum, count(*) AS n
        FROM whole_1 GROUP BY ALL)""",
    "grid AS (SELECT lam, unnest(range(11)) AS lam_user FROM whole)",
    """errors AS (
        SELECT lam::INT AS lam_item, lam_user::INT AS lam_user,
            sqrt(avg(pow(rating - pred - resid_sum / (n + lam_user), 2))) AS rmse
        FROM grid LEFT JOIN (FROM whole_test JOIN users USING (lam, user_id)) USING (lam)
        GROUP BY lam, lam_user)""",
    """SELECT *, rmse IS NOT NULL
        AND row_number() OVER (ORDER BY rmse, lam_item, lam_user) = 1 AS is_best
    FROM errors""",
)

CROSS_VALIDATED_SWEEP = build_query(
    RATED,
    """folded AS (
        SELECT *, ('0x' || left(md5(concat_ws('|', user_id, item_id, ts)), 8))::BIGINT % 5 AS fold
        FROM rated)""",
    *(
        fit(f"m{k}", f"(FROM folded WHERE fold != {k})", TWO_STAGES, NARROW_GRID)
        for k in range(5)
    ),
    *(
        score(f"s{k}", f"m{k}", f"(FROM folded WHERE fold = {k})", TWO_STAGES)
        for k in range(5)
    ),
    f"""errors AS (
        SELECT lam, fold, {rmse("rating - pred")} AS rmse
        FROM ({union(f"FROM s{k}" for k in range(5))}) GROUP BY lam, fold)""",
    """SELECT lam, avg(rmse) AS mean_rmse, stddev_samp(rmse) AS sd_rmse
    FROM m0 LEFT JOIN errors USING (lam) GROUP BY lam""",
)

CALENDAR_FACTOR_SCREEN = build_query(
    RATED,
    SPLITS,
    *(
        _fit_and_score_sql(f"with_{grain}", [*FOUR_STAGES[:3], grain])
        for grain in GRAINS
    ),
    union(f"""SELECT '{grain}' AS factor, {rmse("rating - pred")} AS rmse,
            {rmse("rating - mu - b_item - b_user - b_genres")} AS base_rmse
        FROM with_{grain}_test""" for grain in GRAINS),
)

FACTOR_ORDER_COMPARISON = build_query(
    RATED,
    SPLITS,
    union(
        build_query(
            _fit_and_score_sql("ordered", order),
            f"SELECT '{'>'.join(order)}' AS stages, {rmse('rating - pred')} AS rmse"
            " FROM ordered_test",
        )
        for order in permutations(FOUR_STAGES)
    ),
)
