"""DuckDB reference queries for the jobs in :mod:`halfstar.plans.splitting`."""

from halfstar.plans.common_sql import HOLDOUT, RATED, SPLITS, UTC_TIME, build_query

RATING_STRATA = build_query(
    RATED,
    HOLDOUT,
    """SELECT stratum, min(rating) AS lo, max(rating) AS hi, count(*) AS n,
        ceil(count(*) / 10)::BIGINT AS n_draw
    FROM outer_draw GROUP BY stratum""",
)

STRATIFIED_SPLIT = build_query(
    RATED, HOLDOUT, "SELECT user_id, item_id, rating, ts, stratum, held FROM outer_draw"
)

HOLDOUT_SPLIT = build_query(
    RATED, HOLDOUT, "SELECT user_id, item_id, rating, ts, split FROM holdout"
)

TUNING_SPLIT = build_query(
    RATED, SPLITS, "SELECT user_id, item_id, rating, ts, date, split FROM tuning"
)

SPLIT_AUDIT = build_query(
    RATED,
    SPLITS,
    """SELECT 'holdout' AS stage, count(*) AS n_parent, count(*) FILTER (held) AS n_drawn,
        count(*) FILTER (split = 'dev') AS n_fit, count(*) FILTER (split = 'validation') AS n_held,
        count(*) FILTER (held AND split = 'dev') AS n_returned, 0::BIGINT AS n_dropped
    FROM holdout
    UNION ALL
    SELECT 'tuning', count(*), count(*) FILTER (held), count(*) FILTER (split = 'train'),
        count(*) FILTER (split = 'test'), 0, count(*) FILTER (split = 'dropped')
    FROM tuning""",
)

SPLIT_BALANCE = build_query(
    RATED,
    SPLITS,
    """parts AS (
        SELECT split, ceil(2 * rating)::INT AS half_stars FROM tuning
        UNION ALL SELECT split, ceil(2 * rating)::INT FROM validation)""",
    """cells AS (
        SELECT unnest(['train', 'test', 'validation']) AS split, half_stars, whole_share
        FROM (SELECT half_stars, count(*) / (SELECT count(*) FROM rated) AS whole_share
              FROM parts GROUP BY half_stars))""",
    "counts AS (SELECT split, half_stars, count(*) AS found FROM parts GROUP BY ALL)",
    """SELECT split, half_stars, coalesce(found, 0) AS n,
        coalesce(found, 0) / sum(found) OVER (PARTITION BY split) AS share, whole_share
    FROM cells LEFT JOIN counts USING (split, half_stars)""",
)

COLD_START_ROWS = build_query(
    RATED,
    HOLDOUT,
    """SELECT user_id, item_id, rating, ts, title, genres, new_user, new_item
    FROM holdout WHERE held AND split = 'dev'""",
)

KNOWN_KEY_REQUESTS = build_query(
    RATED,
    f"""SELECT * FROM score_requests
    WHERE user_id IN (SELECT user_id FROM rated) AND item_id IN (SELECT item_id FROM rated)
        AND {UTC_TIME}::DATE IN (SELECT date FROM rated)""",
)
