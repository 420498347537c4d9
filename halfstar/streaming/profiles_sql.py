"""DuckDB SQL for the final results of the jobs in :mod:`halfstar.streaming.profiles`."""

from halfstar.plans.common_sql import EVENTS, UTC_TIME, fit, build_query
from halfstar.plans.upkeep_sql import RATINGS_AND_EVENTS

STREAM_ITEM_EFFECTS = build_query(
    RATINGS_AND_EVENTS,
    fit("whole", "everything", []),
    """SELECT item_id, count(*) AS n, avg(rating) AS mean_rating,
        sum(residual) / (count(*) + 5) AS effect
    FROM whole_0 GROUP BY item_id""",
)

STREAM_DAILY_PROFILE = build_query(
    EVENTS,
    f"marked AS (SELECT *, received_at > {UTC_TIME} + INTERVAL 1 DAY AS late FROM events)",
    """SELECT date, count(*) FILTER (NOT late) AS n, avg(rating) FILTER (NOT late) AS mean_rating,
        count(*) FILTER (late) AS n_late
    FROM marked GROUP BY date""",
)

STREAM_CURRENT_USER_MEANS = build_query(
    EVENTS,
    """marked AS (
        SELECT *, row_number() OVER (
            PARTITION BY user_id, item_id ORDER BY ts DESC, event_id DESC) = 1 AS newest
        FROM events)""",
    """SELECT user_id, count(*) FILTER (newest) AS n_items,
        avg(rating) FILTER (newest) AS mean_rating, count(*) FILTER (NOT newest) AS n_replaced,
        max(ts) AS last_ts
    FROM marked GROUP BY user_id""",
)
