"""DuckDB reference query for the headline metrics of :mod:`halfstar.plans.report`."""

from halfstar.plans.common_sql import build_query, union
from halfstar.plans.profiling_sql import density_sql, support_sql
from halfstar.plans.scoring_sql import FINAL_MODEL
from halfstar.plans.study_sql import ARCHIVE, FINAL_RMSE

_HEADLINE_METRICS = {
    "n_ratings": "count(*) FROM rated",
    "n_dev": "count(*) FROM dev",
    "n_validation": "count(*) FROM validation",
    "n_train": "count(*) FROM train",
    "n_test": "count(*) FROM test",
    "n_users": "n_users FROM matrix",
    "n_items": "n_items FROM matrix",
    "n_cells": "n_cells FROM matrix",
    "density": "density FROM matrix",
    "pct_missing": "pct_missing FROM matrix",
    "top_user_mean_n": "extreme_mean_n FROM supports WHERE entity = 'user'",
    "all_user_mean_n": "overall_mean_n FROM supports WHERE entity = 'user'",
    "bottom_title_mean_n": "extreme_mean_n FROM supports WHERE entity = 'item'",
    "all_item_mean_n": "overall_mean_n FROM supports WHERE entity = 'item'",
    "final_lam": "lam FROM final",
    "final_rmse": FINAL_RMSE,
}

STUDY_REPORT = build_query(
    ARCHIVE,
    FINAL_MODEL,
    f"matrix AS ({density_sql('train')})",
    f"supports AS ({support_sql('train')})",
    union(
        f"SELECT '{metric}' AS metric, (SELECT {metric_sql})::DOUBLE AS value"
        for metric, metric_sql in _HEADLINE_METRICS.items()
    ),
)
