"""DuckDB SQL equivalents of the job outputs in :mod:`halfstar.plans.upkeep`."""

from halfstar.plans.common_sql import EVENTS, RATED, fit, score, build_query
from halfstar.plans.loading_sql import CATALOGUE_EXPORT

# Union of historical ratings and feed events. Only feed rows have an event_id.
RATINGS_AND_EVENTS = (
    f"{RATED},\n{EVENTS},\neverything AS (FROM rated UNION ALL BY NAME FROM events)"
)

_STATUS = """CASE count(event_id) WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted'
    ELSE 'updated' END AS status"""

UPSERT_CATALOGUE = build_query(
    CATALOGUE_EXPORT,
    """SELECT item_id, coalesce(export.title, movies.title) AS title,
        coalesce(export.genres, movies.genres) AS genres,
        CASE WHEN movies.item_id IS NULL THEN 'inserted' WHEN export.item_id IS NULL THEN 'kept'
            WHEN export.title = movies.title AND export.genres = movies.genres THEN 'unchanged'
            ELSE 'updated' END AS status
    FROM movies FULL JOIN export USING (item_id)""",
)

MERGE_RATING_FEED = build_query(
    RATINGS_AND_EVENTS,
    """SELECT user_id, item_id, rating, ts, if(event_id IS NULL, 'history', 'feed') AS source
    FROM everything QUALIFY row_number() OVER (
        PARTITION BY user_id, item_id
        ORDER BY ts DESC, event_id DESC NULLS LAST, rating DESC) = 1""",
)

REFRESH_DAILY_PROFILE = build_query(
    RATINGS_AND_EVENTS,
    f"""SELECT date, count(*) AS n, avg(rating) AS mean_rating, count(event_id) AS n_added,
        {_STATUS}
    FROM everything GROUP BY date""",
)

FOLD_IN_USER_EFFECTS = build_query(
    RATINGS_AND_EVENTS,
    fit("frozen", "rated", ["item"]),
    score("scored", "frozen", "everything", ["item"]),
    f"""SELECT user_id, count(*) AS n, sum(rating - pred) / (count(*) + 5) AS effect, {_STATUS}
    FROM scored GROUP BY user_id""",
)
