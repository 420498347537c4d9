"""Equivalent DuckDB SQL for the jobs in :mod:`halfstar.plans.effects`."""

from halfstar.plans.common_sql import (
    FIVE_STAGES,
    NO_PENALTY,
    RATED,
    TAGS,
    TWO_STAGES,
    fit,
    build_query,
    union,
)

_BASELINE = fit("base", "rated", TWO_STAGES)
_EFFECT = "avg(rating) AS mean_rating, sum(residual) / (count(*) + 5) AS effect"

ITEM_EFFECTS = build_query(
    RATED,
    _BASELINE,
    """SELECT item_id, count(*) AS n, avg(rating) AS mean_rating, fsum(residual) AS resid_sum,
        resid_sum / n AS raw_effect, resid_sum / (n + 5) AS shrunk_effect
    FROM base_0 GROUP BY item_id""",
)

USER_EFFECTS = build_query(
    RATED,
    fit("raw", "rated", ["user"], NO_PENALTY),
    fit("shrunk", "rated", ["user"]),
    fit("net", "rated", TWO_STAGES, NO_PENALTY),
    _BASELINE,
    """SELECT level AS user_id, raw_user.n, raw_user.effect AS raw_effect,
        shrunk_user.effect AS shrunk_effect, net_user.effect AS net_effect,
        base_user.effect AS shrunk_net_effect
    FROM raw_user JOIN shrunk_user USING (level) JOIN net_user USING (level)
        JOIN base_user USING (level)""",
)

FIVE_STAGE_EFFECTS = build_query(
    RATED,
    fit("five", "rated", FIVE_STAGES),
    union(
        f"SELECT '{factor}' AS factor, level::VARCHAR AS level, n, effect FROM five_{factor}"
        for factor in FIVE_STAGES
    ),
)

RELEASE_YEAR_EFFECTS = build_query(
    RATED,
    _BASELINE,
    r"""dated AS (
        SELECT *, try_cast(regexp_extract(title, '\(([0-9]{4})\) *$', 1) AS INT) AS release_year,
            (year - release_year)::INT AS age
        FROM base_2)""",
    union(
        f"""SELECT '{factor}' AS factor, {factor} AS level, count(*) AS n, {_EFFECT}
        FROM dated WHERE release_year IS NOT NULL GROUP BY {factor}"""
        for factor in ("release_year", "age")
    ),
)

GENRE_TAG_EFFECTS = build_query(
    RATED,
    TAGS,
    _BASELINE,
    f"""SELECT tag, count(*) AS n, count(DISTINCT item_id) AS n_items, {_EFFECT}
    FROM base_2 JOIN tags USING (item_id) GROUP BY tag""",
)

USER_GENRE_AFFINITY = build_query(
    RATED,
    TAGS,
    _BASELINE,
    """SELECT user_id, tag, count(*) AS n, sum(residual) / (count(*) + 5) AS affinity
    FROM base_2 JOIN tags USING (item_id) GROUP BY user_id, tag""",
)

LEAD_ACTOR_EFFECTS = build_query(
    RATED,
    _BASELINE,
    "leads AS (SELECT item_id, list_any_value(actors) AS actor FROM movie_details)",
    f"""SELECT actor, count(DISTINCT item_id) AS n_items, count(*) AS n, {_EFFECT}
    FROM base_0 JOIN leads USING (item_id) WHERE actor IS NOT NULL GROUP BY actor""",
)

BUDGET_INFLUENCE = build_query(
    RATED,
    _BASELINE,
    """items AS (
        SELECT ln(budget) AS x, ln(n) AS y, effect AS z
        FROM base_item JOIN (FROM movie_details WHERE budget > 0) ON level = item_id)""",
    """pairs AS (
        SELECT count(*) AS n_items, nullif(corr(x, y), 'nan') AS a, nullif(corr(x, z), 'nan') AS b,
            nullif(corr(y, z), 'nan') AS c
        FROM items)""",
    """SELECT n_items, a AS budget_count, b AS budget_effect, c AS count_effect,
        CASE WHEN greatest(abs(a), abs(c)) < 1 - 1e-12
            THEN (b - a * c) / sqrt((1 - a * a) * (1 - c * c)) END AS budget_effect_net
    FROM pairs""",
)
