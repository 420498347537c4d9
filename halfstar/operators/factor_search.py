"""Selection of a model's factors and their fitting order by test RMSE."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.literals import double
from halfstar.functions.metrics import rmse
from halfstar.functions.penalties import DEFAULT_PENALTY
from halfstar.operators.effects import join_effects, effect_or_zero
from halfstar.operators.factors import Factor, add_factor_columns
from halfstar.operators.fitting import fit_candidates
from halfstar.operators.joins import Lookup, join_lookups
from halfstar.operators.partitioning import fits_broadcast
from halfstar.operators.passes import BLOCK_COLUMN, parts_in_blocks, repeated_passes
from halfstar.operators.profiles import mean_rating
from halfstar.sources.scratch import materialize

# Forward selection stops when no factor reduces the test RMSE by at least this much.
MIN_STEP_GAIN = 0.0001

FactorOrder = tuple[Factor, ...]


def evaluate_candidates(
    residuals: DataFrame, candidates: Mapping[Factor, DataFrame]
) -> DataFrame:
    """Return one row with ``base_rmse`` and the RMSE after adding each candidate on its own.

    ``base_rmse`` is the RMSE of the ``residual`` column. Candidate columns are named after their
    factors. Unseen levels contribute 0.
    """
    residual = F.col("residual")
    return join_effects(residuals, candidates).agg(
        rmse(residual).alias("base_rmse"),
        *(
            rmse(residual - effect_or_zero(factor)).alias(factor.name)
            for factor in candidates
        ),
    )


def select_forward(
    train: DataFrame,
    test: DataFrame,
    factors: Sequence[Factor],
    lam: float = DEFAULT_PENALTY,
    min_gain: float = MIN_STEP_GAIN,
) -> list[tuple[str, float]]:
    """Greedily add the factor that most reduces test RMSE, breaking ties by input order.

    Returns each step's factor name and RMSE, starting with 'mean', or an empty list if ``test`` is
    empty. Each step fits all remaining factors in one pass over ``train`` and scores them in one
    pass over ``test``.
    """
    with parts_in_blocks(factors, train, test) as (_, train, test):
        centred = F.col("rating") - F.lit(mean_rating(train))
        train, test = (df.withColumn("residual", centred) for df in (train, test))
        return _run_forward_selection(train, test, factors, lam, min_gain)


def _run_forward_selection(
    train: DataFrame,
    test: DataFrame,
    factors: Sequence[Factor],
    lam: float,
    min_gain: float,
) -> list[tuple[str, float]]:
    steps, remaining = [], list(factors)
    while remaining:
        candidates = fit_candidates(train, remaining, lam)
        errors = evaluate_candidates(test, candidates).first()
        if errors.base_rmse is None:
            break
        steps = steps or [("mean", errors.base_rmse)]
        best = min(remaining, key=lambda factor: errors[factor.name])
        if errors.base_rmse - errors[best.name] < min_gain:
            break
        steps.append((best.name, errors[best.name]))
        remaining.remove(best)
        train, test = (
            _subtract_stage(df, best, candidates[best]) for df in (train, test)
        )
    return steps


def _subtract_stage(df: DataFrame, factor: Factor, table: DataFrame) -> DataFrame:
    """Subtract a stage's effect from ``residual``, materializing if the join needs a shuffle."""
    residual = F.col("residual") - effect_or_zero(factor)
    result = (
        join_effects(df, {factor: table})
        .withColumn("residual", residual)
        .select(df.columns)
    )
    return (
        result
        if BLOCK_COLUMN in df.columns or fits_broadcast(table)
        else materialize(result)
    )


def evaluate_factor_orders(
    train: DataFrame,
    test: DataFrame,
    factors: Sequence[Factor],
    lam: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Return ``(stages, rmse)`` for every fitting order of ``factors``.

    Orders with a common prefix share those stages, and all stages at the same depth are fitted in
    one pass. Four factors therefore take four passes over ``train`` instead of 96.
    """
    train = add_factor_columns(train, factors)
    test = add_factor_columns(test, factors)
    centred = f"rating - {double(mean_rating(train))}"

    def effect_name(prefix: FactorOrder) -> str:
        return "b_" + "_".join(factor.name for factor in prefix)

    def residual_sql(prefix: FactorOrder) -> str:
        return " - ".join(
            [centred, *(effect_name(prefix[: i + 1]) for i in range(len(prefix)))]
        )

    def build_effect_exprs(factor: Factor, depth: int) -> list[str]:
        return [
            f"sum_{i} / (n + {double(lam if len(prefix) == depth else 0)}) AS {effect_name(prefix)}"
            for i, prefix in enumerate(prefixes_by_last_factor[factor])
        ]

    # Carry earlier effects forward as per-level averages, so each factor needs only one lookup.
    lookups: list[Lookup] = []
    prefixes_by_last_factor: dict[Factor, list[FactorOrder]] = {
        factor: [] for factor in factors
    }
    with repeated_passes(
        train.select("rating", *(f.column for f in factors))
    ) as runner:
        for depth in range(1, len(factors) + 1):
            for prefix in permutations(factors, depth):
                prefixes_by_last_factor[prefix[-1]].append(prefix)
            exprs_by_factor = {
                factor: [
                    residual_sql(p[:-1]) if len(p) == depth else effect_name(p)
                    for p in prefixes
                ]
                for factor, prefixes in prefixes_by_last_factor.items()
            }
            sums = runner.sums(lookups, exprs_by_factor)
            lookups = [
                runner.lookup(f, sums[f], *build_effect_exprs(f, depth))
                for f in factors
            ]

    lookups = [f.lookup(sums[f], *build_effect_exprs(f, len(factors))) for f in factors]
    errors = join_lookups(test, lookups).agg(
        *(
            rmse(F.expr(residual_sql(order))).alias(
                ">".join(factor.name for factor in order)
            )
            for order in permutations(factors)
        )
    )
    return errors.unpivot([], None, "stages", "rmse")
