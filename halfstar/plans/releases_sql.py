"""DuckDB reference queries for the jobs in :mod:`halfstar.plans.releases`."""

from halfstar.plans.common_sql import (
    EVENTS,
    FOUR_STAGES,
    RATED,
    fit,
    rmse,
    score,
    build_query,
    union,
)
from halfstar.plans.upkeep_sql import UPSERT_CATALOGUE

PROPAGATE_CATALOGUE_UPDATE = build_query(
    RATED,
    f"""retagged AS (
        SELECT user_id, item_id, rating, date, merged.genres
        FROM rated LEFT JOIN ({UPSERT_CATALOGUE}) AS merged USING (item_id))""",
    fit("former", "rated", FOUR_STAGES),
    fit("latter", "retagged", FOUR_STAGES),
    union(
        f"""SELECT '{factor}' AS factor, coalesce(a.level, b.level)::VARCHAR AS level,
            coalesce(a.n, 0) AS n_old, a.effect AS effect_old,
            coalesce(b.n, 0) AS n_new, b.effect AS effect_new
        FROM former_{factor} a FULL JOIN latter_{factor} b
            ON a.level IS NOT DISTINCT FROM b.level""" for factor in ("genres", "date")
    ),
)

_MODEL_EVALUATIONS = union(
    f"""SELECT '{name}' AS model, (SELECT count(*) FROM {source}) AS n_fit,
        (SELECT mu FROM {model}) AS mu, count(*) AS n_trial,
        count(*) FILTER (unseen > 0) AS n_unseen, {rmse("rating - pred")} AS rmse
    FROM {model}_tried"""
    for name, model, source in [
        ("current", "serving", "rated"),
        ("candidate", "rival", "extended"),
    ]
)

RETRAIN_AND_PROMOTE = build_query(
    RATED,
    EVENTS,
    """tagged AS (
        SELECT *, received_at::DATE > max(received_at::DATE) OVER () - 7 AS in_trial
        FROM events LEFT JOIN movies USING (item_id))""",
    "trial AS (FROM tagged WHERE in_trial)",
    "extended AS (FROM rated UNION ALL BY NAME FROM tagged WHERE NOT in_trial)",
    fit("serving", "rated", FOUR_STAGES),
    fit("rival", "extended", FOUR_STAGES),
    score("serving_tried", "serving", "trial", FOUR_STAGES),
    score("rival_tried", "rival", "trial", FOUR_STAGES),
    f"trials AS ({_MODEL_EVALUATIONS})",
    """SELECT *, (model = 'candidate') = coalesce(
        (SELECT round(rmse, 9) FROM trials WHERE model = 'candidate')
            < (SELECT round(rmse, 9) FROM trials WHERE model = 'current'), false) AS in_service
    FROM trials""",
)
