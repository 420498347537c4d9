"""DuckDB reference queries for the jobs in :mod:`halfstar.plans.timelines`."""

from halfstar.plans.common_sql import EVENTS, RATED, build_query

_ALL_RATINGS = """used AS (
    SELECT user_id, item_id, rating, date, ts::HUGEINT * 1000000 AS known_at FROM rated
    UNION ALL SELECT user_id, item_id, rating, date, epoch_us(received_at) FROM events)"""

DATE_RANGE_DENSITY = build_query(
    RATED,
    EVENTS,
    _ALL_RATINGS,
    """ranges AS (
        SELECT last_date, unnest([7, 30, 365]) AS n_days
        FROM (SELECT DISTINCT last_day(date) AS last_date FROM used))""",
    """SELECT last_date, n_days, count(date) AS n_ratings, count(DISTINCT user_id) AS n_users,
        count(DISTINCT item_id) AS n_items, n_ratings / nullif(n_users * n_items, 0) AS density
    FROM ranges LEFT JOIN used ON date > last_date - n_days AND date <= last_date
    GROUP BY last_date, n_days""",
)

MONTHLY_TURNOVER = build_query(
    RATED,
    EVENTS,
    _ALL_RATINGS,
    """active AS (
        SELECT date_trunc('month', date)::DATE AS month, 'user_id' AS entity, user_id AS id
        FROM used UNION SELECT date_trunc('month', date)::DATE, 'item_id', item_id FROM used)""",
    """gaps AS (
        SELECT *, date_diff('month', lag(month) OVER own, month) AS gap
        FROM active WINDOW own AS (PARTITION BY entity, id ORDER BY month))""",
    """SELECT month, entity, count(*) AS n_active, count(*) FILTER (gap IS NULL) AS n_new,
        count(*) FILTER (gap = 1) AS n_retained, count(*) FILTER (gap > 1) AS n_returned
    FROM gaps GROUP BY month, entity""",
)


def _known(name: str, key: str) -> str:
    """Build CTE ``name`` with each request's count and sum of earlier ratings matching on ``key``."""
    return f"""{name} AS (
        SELECT request_id, coalesce(n, 0) AS {name}_n, coalesce(total, 0) AS {name}_sum
        FROM (SELECT *, {key} AS key, ts::HUGEINT * 1000000 AS asked_at FROM score_requests) asked
        ASOF LEFT JOIN (
            SELECT DISTINCT key, known_at, count(*) OVER up AS n, sum(rating) OVER up AS total
            FROM (SELECT *, {key} AS key FROM used)
            WINDOW up AS (PARTITION BY key ORDER BY known_at)
        ) steps ON asked.key = steps.key AND asked_at > known_at)"""


POINT_IN_TIME_SCORES = build_query(
    RATED,
    EVENTS,
    _ALL_RATINGS,
    _known("everyone", "0"),
    _known("movie", "item_id"),
    _known("person", "user_id"),
    """SELECT request_id, everyone_n AS n_known, everyone_sum / nullif(everyone_n, 0) AS mu,
        movie_n AS item_n, coalesce((movie_sum - item_n * mu) / (item_n + 5), 0) AS item_effect,
        person_n AS user_n, coalesce((person_sum - user_n * mu) / (user_n + 5), 0) AS user_effect,
        mu + item_effect + user_effect AS pred
    FROM everyone JOIN movie USING (request_id) JOIN person USING (request_id)""",
)
