"""DuckDB reference queries for the jobs in :mod:`halfstar.plans.profiling`."""

from halfstar.plans.common_sql import (
    GRAINS,
    RATED,
    UTC_TIME,
    calendar_columns,
    build_query,
    union,
)


def _profile_sql(source: str, grains) -> str:
    return union(
        f"""SELECT '{grain}' AS grain, {grain}::VARCHAR AS level, count(*) AS n,
            avg(rating) AS mean_rating
        FROM (SELECT *, ts AS instant FROM {source}) GROUP BY {grain}
        HAVING count(*) >= {1 if grain in ("instant", "date") else 100}"""
        for grain in grains
    )


def _histogram_sql(n_bins: int) -> tuple[str, ...]:
    """Build the CTEs and final SELECT for a histogram of the table ``points(series, x)``."""
    return (
        f"""widths AS (
            SELECT series, min(x) AS low,
                if(max(x) > min(x), (max(x) - min(x)) / {n_bins - 1}, 0.1::DOUBLE) AS w
            FROM points GROUP BY series)""",
        "layout AS (SELECT series, w, w / 2 + floor((low - w / 2) / w) * w AS origin FROM widths)",
        """counts AS (
            SELECT series, greatest(0, ceil((x - origin) / w - 1e-8) - 1)::INT AS bin, count(*) AS n
            FROM points JOIN layout USING (series) GROUP BY ALL)""",
        "bins AS (SELECT series, unnest(range(max(bin) + 1)) AS bin FROM counts GROUP BY series)",
        """SELECT series, bin::INT AS bin, origin + bin * w AS lo, origin + bin * w + w AS hi,
            coalesce(n, 0) AS n
        FROM bins JOIN layout USING (series) LEFT JOIN counts USING (series, bin)""",
    )


def _extremes_sql(source: str, key: str, direction: str) -> str:
    return f"""SELECT {key}, avg(rating) - (SELECT avg(rating) FROM {source}) AS effect,
        count(*) AS n, rank() OVER (ORDER BY avg(rating) {direction})::INT AS rank,
        row_number() OVER (ORDER BY avg(rating) {direction}, {key} NULLS LAST) <= 10 AS shown
    FROM {source} GROUP BY {key} QUALIFY rank <= 10"""


def density_sql(source: str) -> str:
    return f"""SELECT count(*) AS n_ratings, avg(rating) AS mu, count(DISTINCT user_id) AS n_users,
        count(DISTINCT item_id) AS n_items, n_users * n_items AS n_cells,
        n_ratings / nullif(n_cells, 0) AS raw_density, round_even(raw_density, 3) AS density,
        round_even(100 * (1 - density), 2) AS pct_missing
    FROM {source}"""


def support_sql(source: str) -> str:
    return union(
        f"""SELECT '{entity}' AS entity, count(*) AS n_extreme,
            round_even(100 * sum(n) / count(*), 0) / 100 AS extreme_mean_n,
            (SELECT round_even(100 * count(*) / nullif(count(DISTINCT {entity}_id), 0), 0) / 100
             FROM {source}) AS overall_mean_n
        FROM ({_extremes_sql(source, key, direction)})"""
        for entity, key, direction in [
            ("user", "user_id", "DESC"),
            ("item", "title", "ASC"),
        ]
    )


ENRICH_RATINGS = (
    "SELECT ratings.*, title, genres FROM ratings LEFT JOIN movies USING (item_id)"
)

PREVIEW_RATINGS = build_query(
    RATED,
    """SELECT row_number() OVER (ORDER BY user_id, item_id, ts, rating)::INT AS position,
        user_id, item_id, rating, ts, title, genres
    FROM rated QUALIFY position <= 10""",
)

RATING_QUALITY_AUDIT = build_query(
    RATED,
    "different AS (SELECT DISTINCT user_id, item_id, rating, ts FROM rated)",
    """SELECT count(*) AS n_rows,
        count(*) - count(user_id) AS null_user, count(*) - count(item_id) AS null_item,
        count(*) - count(rating) AS null_rating, count(*) - count(ts) AS null_ts,
        count(*) FILTER (isnan(rating) OR rating < 0.5 OR rating > 5) AS off_scale,
        (SELECT count(*) FROM rated) AS n_valid,
        (SELECT count(*) FROM rated) - (SELECT count(*) FROM different) AS exact_copies,
        (SELECT count(*) FROM (SELECT 1 FROM different GROUP BY user_id, item_id
                               HAVING count(*) > 1)) AS repeated_pairs,
        (SELECT count(*) FROM rated ANTI JOIN movies USING (item_id)) AS unlisted,
        (SELECT count(*) FROM rated SEMI JOIN movies USING (item_id)
         WHERE coalesce(genres, '') = '') AS no_genres
    FROM ratings""",
)

MATRIX_DENSITY = build_query(RATED, density_sql("rated"))

CALENDAR_FEATURES = build_query(
    RATED,
    f"""SELECT user_id, item_id, rating, ts, {UTC_TIME} AS rated_at, date,
        {", ".join(f"{grain}::INT AS {grain}" for grain in GRAINS[1:])}
    FROM rated""",
)

CALENDAR_PROFILES = build_query(RATED, _profile_sql("rated", ["instant", *GRAINS]))

_NEW_YORK_TIME = "timezone('America/New_York', to_timestamp(ts))"
LOCAL_TIME_PROFILE = build_query(
    RATED,
    f"wall_clock AS (SELECT rating, ts, {calendar_columns(_NEW_YORK_TIME)} FROM rated)",
    f"SELECT * REPLACE (level::INT AS level) FROM ({_profile_sql('wall_clock', GRAINS[1:])})",
)

CALENDAR_HISTOGRAMS = build_query(
    f"points AS (SELECT grain AS series, mean_rating AS x FROM ({CALENDAR_PROFILES}))",
    *_histogram_sql(20),
)

CALENDAR_GRAIN_RANKING = build_query(
    RATED,
    f"""SELECT grain, count(*) AS n_groups, min(mean_rating) AS min_mean,
        max(mean_rating) AS max_mean, stddev_samp(mean_rating) AS spread,
        row_number() OVER (ORDER BY round(spread, 9) DESC, grain)::INT AS position
    FROM ({_profile_sql("rated", GRAINS)}) GROUP BY grain HAVING count(*) >= 2""",
)

EFFECT_HISTOGRAMS = build_query(
    RATED,
    "centred AS (SELECT *, avg(rating) OVER () AS mu FROM rated)",
    """points AS (
        SELECT 'item_mean' AS series, avg(rating) AS x FROM centred GROUP BY item_id
        UNION ALL SELECT 'item_effect', avg(rating) - mu FROM centred GROUP BY item_id, mu
        UNION ALL SELECT 'user_effect', avg(rating) - mu FROM centred GROUP BY user_id, mu)""",
    *_histogram_sql(30),
)

TOP_USERS = build_query(RATED, _extremes_sql("rated", "user_id", "DESC"))

BOTTOM_TITLES = build_query(RATED, _extremes_sql("rated", "title", "ASC"))

SUPPORT_COMPARISON = build_query(RATED, support_sql("rated"))
