"""Equivalent DuckDB SQL for the only deterministic job in :mod:`halfstar.plans.learning`."""

from halfstar.plans.common_sql import (
    HOLDOUT,
    RATED,
    TWO_STAGES,
    fit,
    score,
    build_query,
)

NEIGHBOUR_RATING_PREDICTIONS = build_query(
    RATED,
    HOLDOUT,
    fit("baseline", "dev", TWO_STAGES),
    score("scored", "baseline", "validation", TWO_STAGES),
    "pairs AS (SELECT user_id, item_id, avg(residual) AS x FROM baseline_2 GROUP BY ALL)",
    """alike AS (
        SELECT a.item_id, b.item_id AS other,
            sum(a.x * b.x) / (sqrt(sum(a.x * a.x) * sum(b.x * b.x)) + 5) AS similarity
        FROM pairs a JOIN pairs b ON a.user_id = b.user_id AND a.item_id != b.item_id
        GROUP BY a.item_id, b.item_id HAVING count(*) >= 5 AND similarity > 1e-9)""",
    """votes AS (
        SELECT v.user_id, v.item_id, count(*) AS n,
            sum(similarity * x) / (1 + sum(similarity)) AS shift
        FROM (SELECT DISTINCT user_id, item_id FROM validation) v
            JOIN pairs p ON p.user_id = v.user_id
            JOIN alike s ON s.item_id = v.item_id AND s.other = p.item_id
        GROUP BY v.user_id, v.item_id)""",
    """SELECT user_id, item_id, rating, ts, scored.pred AS base, coalesce(n, 0) AS n_neighbours,
        scored.pred + coalesce(shift, 0) AS pred
    FROM scored LEFT JOIN votes USING (user_id, item_id)""",
)
