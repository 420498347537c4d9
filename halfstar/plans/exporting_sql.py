"""Equivalent DuckDB SQL for the job in :mod:`halfstar.plans.exporting`."""

from halfstar.plans.common_sql import FOUR_STAGES, RATED, rmse, build_query, union
from halfstar.plans.scoring_sql import FINAL_MODEL

_SECTIONS = union(
    [
        "SELECT 'leaderboard' AS section, model AS name, lam, rmse_test AS value FROM board",
        f"""SELECT 'final' AS section, unnest(['mu', 'rmse']) AS name, min(lam) AS lam,
            unnest([min(mu), {rmse("rating - pred")}]) AS value
        FROM validated""",
        """SELECT 'item' AS section, level::VARCHAR AS name, title, n, lam, effect AS value
        FROM final_item LEFT JOIN movies ON item_id = level""",
        *(
            f"""SELECT '{factor}' AS section, level::VARCHAR AS name, n, lam, effect AS value
            FROM final_{factor}"""
            for factor in FOUR_STAGES[1:]
        ),
    ]
)

EXPORT_STUDY_RESULTS = build_query(
    RATED,
    FINAL_MODEL,
    f"""SELECT unnest(['csv', 'json']) AS format, section, name, title, n, lam, value
    FROM ({_SECTIONS})""",
)
