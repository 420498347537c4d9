"""Reference DuckDB queries for the jobs in :mod:`halfstar.plans.diagnostics`."""

from halfstar.plans.common_sql import (
    FIVE_STAGES,
    FOUR_STAGES,
    HOLDOUT,
    RATED,
    SPLITS,
    TWO_STAGES,
    fit,
    rmse,
    score,
    build_query,
    union,
)
from halfstar.plans.scoring_sql import FINAL_MODEL, TUNED_PENALTY

_POLICIES = {
    "strict": ("if(unseen = 0, pred, NULL)", "true"),
    "skip": ("pred", "unseen = 0"),
    "zero": ("pred", "true"),
    "zero_clipped": ("least(5, greatest(0.5, pred))", "true"),
}
UNSEEN_KEY_POLICIES = build_query(
    RATED,
    HOLDOUT,
    fit("four", "dev", FOUR_STAGES),
    score("scored", "four", "validation", FOUR_STAGES),
    union(
        f"""SELECT '{policy}' AS policy, count(*) AS n,
            (SELECT count(*) FROM scored WHERE unseen > 0) AS n_unseen,
            {rmse(f"rating - {pred_expr}")} AS rmse
        FROM scored WHERE {filter_expr}"""
        for policy, (pred_expr, filter_expr) in _POLICIES.items()
    ),
)

_VARIANTS = [
    ("train", "train", "before_refit"),
    ("dev_train_mean", "dev", "validated"),
    ("dev_own_mean", "dev", "recentred"),
]
REFIT_GAIN = build_query(
    RATED,
    FINAL_MODEL,
    fit("tuned", "train", FOUR_STAGES, TUNED_PENALTY),
    score("before_refit", "tuned", "validation", FOUR_STAGES),
    fit("own", "dev", FOUR_STAGES, TUNED_PENALTY),
    score("recentred", "own", "validation", FOUR_STAGES),
    union(
        f"""SELECT '{variant}' AS variant, (SELECT count(*) FROM {train_table}) AS n_fit,
            (SELECT avg(rating) FROM {"dev" if "own" in variant else "train"}) AS mu,
            count(*) FILTER (unseen > 0) AS n_unseen, {rmse("rating - pred")} AS rmse
        FROM {scored_table} HAVING EXISTS (FROM final)"""
        for variant, train_table, scored_table in _VARIANTS
    ),
)

ERROR_BY_SUPPORT = build_query(
    RATED,
    SPLITS,
    "centred AS (SELECT *, rating - (SELECT avg(rating) FROM train) AS d FROM tuning)",
    union(
        f"""SELECT '{entity}' AS entity, pow(2, floor(log2(m)))::BIGINT AS band, count(*) AS n,
            {rmse("d - s / m")} AS rmse_raw, {rmse("d - s / (m + 5)")} AS rmse_shrunk
        FROM centred JOIN (
            SELECT {entity}_id, sum(d) AS s, count(*) AS m
            FROM centred WHERE split = 'train' GROUP BY ALL) USING ({entity}_id)
        WHERE split = 'test' GROUP BY band"""
        for entity in TWO_STAGES
    ),
)

PREDICTION_CALIBRATION = build_query(
    RATED,
    HOLDOUT,
    fit("base", "dev", TWO_STAGES),
    score("scored", "base", "validation", TWO_STAGES),
    f"""SELECT floor(2 * pred)::INT AS band, count(*) AS n, avg(pred) AS mean_pred,
        avg(rating) AS mean_rating, {rmse("rating - pred")} AS rmse, avg(abs(rating - pred)) AS mae
    FROM scored GROUP BY band""",
)


def _squared_error_sql(n_stages: int) -> str:
    effect_terms = "".join(
        f" - coalesce(b_{factor}, 0)" for factor in FIVE_STAGES[:n_stages]
    )
    return f"pow(rating - mu{effect_terms}, 2)"


STAGE_GAIN_TEST = build_query(
    RATED,
    SPLITS,
    fit("five", "train", FIVE_STAGES),
    score("scored", "five", "test", FIVE_STAGES),
    union(
        f"""SELECT '{factor}' AS factor, avg(d) AS mean_gain,
            stddev_samp(d) / sqrt(count(*)) AS std_error,
            coalesce(mean_gain > 1.96 * std_error, false) AS significant
        FROM (SELECT {_squared_error_sql(stage_idx)} - {_squared_error_sql(stage_idx + 1)} AS d FROM scored)"""
        for stage_idx, factor in enumerate(FIVE_STAGES)
    ),
)

ROLLING_YEAR_BACKTEST = build_query(
    RATED,
    "busy AS (SELECT year AS target FROM rated GROUP BY year HAVING count(*) >= 100)",
    """earlier AS (
        SELECT *, avg(rating) OVER (PARTITION BY target) AS mu
        FROM busy JOIN rated ON year < target)""",
    "fits AS (SELECT target, mu, count(*) AS n_fit FROM earlier GROUP BY ALL HAVING n_fit >= 100)",
    """items AS (
        SELECT target, item_id, sum(rating - mu) / (count(*) + 5) AS b_item
        FROM earlier GROUP BY target, item_id)""",
    """users AS (
        SELECT target, user_id, sum(rating - mu - b_item) / (count(*) + 5) AS b_user
        FROM earlier JOIN items USING (target, item_id) GROUP BY target, user_id)""",
    f"""SELECT target::INT AS year, n_fit, count(*) AS n_scored,
        count(*) FILTER (b_item IS NULL OR b_user IS NULL) AS n_unseen,
        {rmse("rating - mu - coalesce(b_item, 0) - coalesce(b_user, 0)")} AS rmse,
        {rmse("rating - mu")} AS rmse_mean
    FROM fits JOIN rated ON year = target
        LEFT JOIN items USING (target, item_id) LEFT JOIN users USING (target, user_id)
    GROUP BY target, n_fit""",
)
