"""DuckDB reference queries for the jobs in :mod:`halfstar.plans.recommending`."""

from halfstar.plans.common_sql import HOLDOUT, RATED, TAGS, fit, build_query, union

RECOMMEND_UNRATED_ITEMS = build_query(
    RATED,
    fit("three", "rated", ["item", "user", "genres"]),
    """candidates AS (
        SELECT item_id, i.effect + g.effect AS score,
            row_number() OVER (ORDER BY round(i.effect + g.effect, 9) DESC, item_id) AS place
        FROM movies JOIN three_item i ON item_id = i.level
            JOIN three_genres g ON genres IS NOT DISTINCT FROM g.level)""",
    """within_reach AS (
        SELECT level AS user_id, item_id, place, mu + effect + score AS pred
        FROM three_user JOIN three USING (lam) JOIN candidates ON place <= n + 10)""",
    """SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY place)::INT AS rank,
        item_id, pred
    FROM within_reach ANTI JOIN rated USING (user_id, item_id) QUALIFY rank <= 10""",
)


def _hit_rate_sql(ranker: str, score_expr: str) -> str:
    return build_query(
        f"""ranked AS (
            SELECT level AS item_id, row_number() OVER (ORDER BY {score_expr} DESC, level) AS place
            FROM base_item)""",
        """lists AS (
            SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY place) AS rank
            FROM (FROM users JOIN ranked ON place <= n + 10) ANTI JOIN dev USING (user_id, item_id)
            QUALIFY rank <= 10)""",
        """hits AS (
            SELECT user_id, count(*) AS n_hits, min(rank) AS first_hit
            FROM lists JOIN targets USING (user_id, item_id) GROUP BY user_id)""",
        f"""SELECT '{ranker}' AS ranker, count(*) AS n_users,
            avg((n_hits IS NOT NULL)::INT) AS hit_rate,
            avg(coalesce(n_hits, 0) / n_targets) AS recall, avg(coalesce(1 / first_hit, 0)) AS mrr,
            (SELECT count(DISTINCT item_id) FROM lists) AS n_items
        FROM users LEFT JOIN hits USING (user_id)""",
    )


RECOMMENDATION_HIT_RATE = build_query(
    RATED,
    HOLDOUT,
    fit("base", "dev", ["item", "user"]),
    """targets AS (
        SELECT user_id, item_id FROM validation WHERE rating >= 4
        EXCEPT SELECT user_id, item_id FROM dev)""",
    """users AS (
        SELECT user_id, n, count(*) AS n_targets
        FROM targets JOIN base_user ON user_id = level GROUP BY ALL)""",
    union(
        [_hit_rate_sql("effect", "round(effect, 9)"), _hit_rate_sql("popularity", "n")]
    ),
)

TOP_ITEMS_PER_GENRE = build_query(
    RATED,
    TAGS,
    fit("base", "rated", ["item"]),
    """SELECT tag,
        row_number() OVER (PARTITION BY tag ORDER BY round(effect, 9) DESC, item_id)::INT AS rank,
        item_id, title, n, effect
    FROM tags JOIN movies USING (item_id) JOIN base_item ON item_id = level QUALIFY rank <= 10""",
)

SIMILAR_ITEMS = build_query(
    RATED,
    """latest AS (
        FROM rated QUALIFY
        row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, rating DESC) = 1)""",
    """pairs AS (
        SELECT a.item_id, b.item_id AS neighbour_id, count(*) AS n_common,
            corr(a.rating, b.rating) * count(*) / (count(*) + 5) AS similarity
        FROM latest a JOIN latest b ON a.user_id = b.user_id AND a.item_id != b.item_id
        GROUP BY a.item_id, b.item_id
        HAVING count(*) >= 5
            AND min(a.rating) < max(a.rating) AND min(b.rating) < max(b.rating))""",
    """SELECT item_id, row_number() OVER (
            PARTITION BY item_id ORDER BY round(similarity, 9) DESC, neighbour_id)::INT AS rank,
        neighbour_id, n_common, similarity
    FROM pairs WHERE round(similarity, 9) > 0 QUALIFY rank <= 10""",
)
