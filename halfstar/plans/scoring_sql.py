"""DuckDB reference queries for the jobs in :mod:`halfstar.plans.scoring`."""

from halfstar.plans.common_sql import (
    FOUR_STAGES,
    RATED,
    SPLITS,
    UTC_TIME,
    fit,
    rmse,
    score,
    build_query,
    union,
)
from halfstar.plans.tuning_sql import LEADERBOARD_CTES

TUNED_PENALTY = "SELECT lam FROM board WHERE model = 'reg_date' AND lam IS NOT NULL"

# CTEs that read ``rated`` and define the model ``final`` and its predictions, ``validated``.
FINAL_MODEL = f"""{SPLITS},
{LEADERBOARD_CTES},
{fit("final", "dev", FOUR_STAGES, TUNED_PENALTY, mean_of="train")},
{score("validated", "final", "validation", FOUR_STAGES)}"""

TRAIN_FINAL_MODEL = build_query(
    RATED,
    FINAL_MODEL,
    union(f"""SELECT '{factor}' AS factor, level::VARCHAR AS level, n, effect, mu, lam
        FROM final_{factor} JOIN final USING (lam)""" for factor in FOUR_STAGES),
)

VALIDATE_FINAL_MODEL = build_query(
    RATED,
    FINAL_MODEL,
    f"""SELECT min(lam) AS lam, min(mu) AS mu, count(*) AS n,
        count(*) FILTER (unseen > 0) AS n_unseen, {rmse("rating - pred")} AS rmse,
        rmse < 0.8649 AS meets_target
    FROM validated""",
)

VALIDATION_PREDICTIONS = build_query(
    RATED,
    FINAL_MODEL,
    "SELECT user_id, item_id, rating, ts, b_item, b_user, b_genres, b_date, pred FROM validated",
)

BATCH_SCORE_REQUESTS = build_query(
    RATED,
    fit("whole", "rated", FOUR_STAGES),
    f"""requests AS (
        SELECT *, {UTC_TIME}::DATE AS date FROM score_requests LEFT JOIN movies USING (item_id))""",
    score("scored", "whole", "requests", FOUR_STAGES),
    "SELECT request_id, pred, unseen AS n_unseen FROM scored",
)
