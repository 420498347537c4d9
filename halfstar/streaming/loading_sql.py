"""DuckDB SQL for the final result of the job in :mod:`halfstar.streaming.loading`."""

from halfstar.plans.common_sql import build_query
from halfstar.plans.loading_sql import VALIDATED_LINES

STREAM_LOAD_RATING_LINES = build_query(
    VALIDATED_LINES,
    """SELECT file_name, count(*) - count(reason) AS n_good, count(reason) AS n_rejected,
        coalesce(sum(rating) FILTER (reason IS NULL), 0) AS rating_sum
    FROM judged GROUP BY file_name""",
)
