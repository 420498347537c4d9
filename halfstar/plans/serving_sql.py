"""DuckDB reference queries for the jobs in :mod:`halfstar.plans.serving`."""

from halfstar.plans.common_sql import (
    FOUR_STAGES,
    RATED,
    UTC_TIME,
    calendar_columns,
    fit,
    score,
    build_query,
)

HISTORY_PREDICTIONS = build_query(
    RATED,
    fit("whole", "rated", FOUR_STAGES),
    score("scored", "whole", "rated", FOUR_STAGES),
    "SELECT user_id, item_id, rating, ts, pred FROM scored",
)

SCORE_REQUESTS_IN_SQL = build_query(
    RATED,
    fit("whole", "rated", FOUR_STAGES),
    f"""requests AS (
        SELECT *, {calendar_columns()} FROM score_requests LEFT JOIN movies USING (item_id))""",
    score("scored", "whole", "requests", FOUR_STAGES),
    "SELECT request_id, date, hour, pred, unseen AS n_unseen FROM scored",
)

ROUTE_REQUESTS = build_query(
    RATED,
    f"""SELECT *, coalesce(
        user_id IN (SELECT user_id FROM rated) AND item_id IN (SELECT item_id FROM rated)
        AND {UTC_TIME}::DATE IN (SELECT date FROM rated), false) AS known
    FROM score_requests""",
)
