"""DuckDB SQL for the final results of the jobs in :mod:`halfstar.streaming.monitoring`."""

from halfstar.plans.common_sql import (
    EVENTS,
    RATED,
    TWO_STAGES,
    fit,
    rmse,
    score,
    build_query,
)

_SCORED_EVENTS = (
    RATED,
    EVENTS,
    fit("base", "rated", TWO_STAGES),
    score("scored", "base", "events", TWO_STAGES),
)

STREAM_ERROR_MONITOR = build_query(
    *_SCORED_EVENTS,
    """windowed AS (
        SELECT *, (floor(ts / 21600)::BIGINT - unnest([0, 1, 2, 3])) * 21600 AS window_start
        FROM scored)""",
    f"""SELECT window_start, count(*) AS n, count(*) FILTER (unseen > 0) AS n_unseen,
        {rmse("rating - pred")} AS rmse, rmse < 0.8649 AS meets_target
    FROM windowed GROUP BY window_start""",
)

STREAM_ITEM_DRIFT = build_query(
    *_SCORED_EVENTS,
    """SELECT item_id, date, count(*) AS n, avg(rating - pred) AS mean_residual
    FROM scored GROUP BY item_id, date HAVING n >= 10 AND abs(mean_residual) >= 1""",
)
