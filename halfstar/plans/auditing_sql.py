"""Reference DuckDB query for the job in :mod:`halfstar.plans.auditing`."""

from halfstar.plans.common_sql import RATED, SPLITS, build_query, union

STORE_AUDITED_SPLITS = build_query(
    RATED,
    SPLITS,
    union(
        f"""SELECT '{child}' AS split, '{parent}' AS parent,
            count(*) FILTER ({table}.split = '{child}') AS n, count(*) AS n_parent
        FROM {table}"""
        for parent, table, children in [
            ("whole", "holdout", ["dev", "validation"]),
            ("dev", "tuning", ["train", "test", "dropped"]),
        ]
        for child in children
    ),
)
