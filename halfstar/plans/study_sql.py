"""DuckDB reference queries for the jobs in :mod:`halfstar.plans.study`."""

from halfstar.plans.common_sql import (
    FIVE_STAGES,
    SPLITS,
    UTC_TIME,
    calendar_columns,
    fit,
    rmse,
    score,
    splits,
    build_query,
    union,
)
from halfstar.plans.loading_sql import LOAD_ENRICHED_ARCHIVE
from halfstar.plans.scoring_sql import FINAL_MODEL
from halfstar.plans.tuning_sql import leaderboard_ctes

ARCHIVE = f"rated AS (SELECT *, {calendar_columns()} FROM ({LOAD_ENRICHED_ARCHIVE}))"

FINAL_RMSE = f"(SELECT round_even({rmse('rating - pred')}, 5) FROM validated)"

RATING_STUDY = build_query(
    ARCHIVE,
    FINAL_MODEL,
    f"""SELECT position, model, lam, rmse_test,
        if(model = 'reg_date', {FINAL_RMSE}, NULL) AS rmse_final
    FROM board""",
)

CONFIGURED_STUDY = build_query(
    f"""rated AS (
        SELECT *, {UTC_TIME}::DATE AS date,
            hour(timezone('America/New_York', to_timestamp(ts))) AS hour
        FROM ({LOAD_ENRICHED_ARCHIVE}))""",
    splits(5, 4),
    leaderboard_ctes(
        "SELECT range / 2 AS lam FROM range(41)",
        "SELECT range / 2 AS lam FROM range(4, 25)",
    ),
    fit(
        "final",
        "dev",
        FIVE_STAGES,
        "FROM board WHERE model = 'reg_hour'",
        mean_of="train",
    ),
    score("validated", "final", "validation", FIVE_STAGES),
    f"""SELECT position, model, lam, rmse_test,
        if(model = 'reg_hour' AND lam IS NOT NULL, {FINAL_RMSE}, NULL) AS rmse_final,
        (SELECT count(*) FROM test) AS n_test, (SELECT count(*) FROM validation) AS n_validation
    FROM board""",
)

PREPARE_STUDY_SPLITS = build_query(
    ARCHIVE,
    SPLITS,
    union(
        f"""SELECT '{split}' AS split, count(*) AS n, count(DISTINCT user_id) AS n_users,
            count(DISTINCT item_id) AS n_items, count(DISTINCT date) AS n_dates,
            count(*) - count(title) AS n_unlisted, avg(rating) AS mean_rating
        FROM {split}"""
        for split in ("dev", "validation", "train", "test")
    ),
)
