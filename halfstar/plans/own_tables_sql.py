"""Equivalent DuckDB SQL for the job in :mod:`halfstar.plans.own_tables`."""

from halfstar.plans.common_sql import (
    NARROW_GRID,
    stratified_sample_sql,
    fit,
    score,
    build_query,
)

_STAGES = ("o_custkey", "o_orderpriority")


def _flag_holdout_sql(name: str, source: str, seed: int) -> str:
    """Flag holdout rows as ``held``, and rows whose levels all occur outside it as ``known``."""
    is_known = " AND ".join(
        f"bool_or(NOT held) OVER (PARTITION BY {stage})" for stage in _STAGES
    )
    return f"""{stratified_sample_sql(f"{name}_draw", source, seed, 10, "row_id")},
{name} AS (SELECT * EXCLUDE (stratum), {is_known} AS known FROM {name}_draw)"""


OWN_TABLE_STUDY = build_query(
    f"""used AS (
        SELECT o_orderkey AS row_id, o_totalprice AS rating, {", ".join(_STAGES)}
        FROM orders WHERE isfinite(o_totalprice))""",
    _flag_holdout_sql("holdout", "used", 1),
    "dev AS (SELECT * EXCLUDE (held, known) FROM holdout WHERE NOT (held AND known))",
    "validation AS (FROM holdout WHERE held AND known)",
    _flag_holdout_sql("tuning", "dev", 10221),
    "train AS (FROM tuning WHERE NOT held)",
    "test AS (FROM tuning WHERE held AND known)",
    fit("tried", "train", _STAGES, NARROW_GRID),
    score("tested", "tried", "test", _STAGES),
    """best AS (
        SELECT lam FROM tested GROUP BY lam ORDER BY sum(pow(rating - pred, 2)), lam LIMIT 1)""",
    fit("final", "dev", _STAGES, "FROM best", mean_of="train"),
    score("validated", "final", "validation", _STAGES),
    """parts AS (
        SELECT row_id, rating, if(NOT held, 'train', if(known, 'test', 'dropped')) AS split
        FROM tuning UNION ALL SELECT row_id, rating, 'validation' FROM validation)""",
    """SELECT row_id, parts.rating AS target, split, (FROM best) AS lam, pred
    FROM parts LEFT JOIN validated USING (row_id)""",
)
