"""DuckDB SQL for the final results of the jobs in :mod:`halfstar.streaming.predicting`."""

from halfstar.plans.common_sql import EVENTS, RATED, TWO_STAGES, fit, score, build_query
from halfstar.plans.upkeep_sql import RATINGS_AND_EVENTS

STREAM_REQUEST_OUTCOMES = build_query(
    RATED,
    EVENTS,
    fit("base", "rated", TWO_STAGES),
    score("scored", "base", "score_requests", TWO_STAGES),
    """SELECT request_id, pred, event_id, rating
    FROM scored r LEFT JOIN events e
        ON r.user_id = e.user_id AND r.item_id = e.item_id AND e.ts - r.ts BETWEEN 0 AND 86400
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY e.ts, event_id) = 1""",
)

STREAM_ONLINE_PREDICTIONS = build_query(
    RATINGS_AND_EVENTS,
    fit("frozen", "everything", [], mean_of="rated"),
    """SELECT event_id, item_id, rating, count(*) OVER earlier AS n_before,
        mu + coalesce(sum(residual) OVER earlier, 0) / (n_before + 5) AS pred
    FROM frozen_0
    WINDOW earlier AS (
        PARTITION BY item_id ORDER BY received_at NULLS FIRST, event_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY event_id IS NOT NULL""",
)
