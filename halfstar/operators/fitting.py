"""Fit additive models for a single penalty, or for a whole penalty grid in the same passes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.literals import double, double_array_sql
from halfstar.functions.penalties import DEFAULT_PENALTY
from halfstar.operators.effects import EffectModel, build_effect_table
from halfstar.operators.factors import (
    Factor,
    HotLevels,
    build_count_and_sum_aggs,
    aggregate_by_level,
    add_factor_columns,
)
from halfstar.operators.partitioning import (
    HotKeys,
    fits_broadcast,
    has_many_splits,
    is_large,
    choose_num_partitions,
)
from halfstar.operators.passes import BLOCK_COLUMN, get_block_columns, get_pass_runner
from halfstar.sources.scratch import materialize, materialize_buckets


@dataclass(frozen=True)
class GridFit:
    """Stagewise models fitted over a penalty grid, one per penalty.

    ``sums`` holds the stage tables in fitting order. Each has its factor's column, ``n``, and the
    residual sum ``sum_<i>`` for the i-th penalty. The first stage has only ``sum_0``, because
    its residuals do not depend on the penalty.
    """

    mu: float | None
    penalties: Sequence[float]
    sums: Mapping[Factor, DataFrame]
    hot: HotLevels = field(default_factory=HotLevels)

    def at(self, lam: float) -> EffectModel:
        """Return the model for the penalty ``lam``, which must be in the grid."""
        i, tables = self.penalties.index(lam), {}
        for factor, table in self.sums.items():
            sum_cols = self._sums(factor)
            tables[factor] = build_effect_table(
                table, factor, sum_cols[i if len(sum_cols) > 1 else 0], lam
            )
        return EffectModel(self.mu, lam, tables)

    def per_penalty(self, rows: DataFrame) -> DataFrame:
        """Explode each row by penalty ``lam`` and add every stage's sum, count and effect.

        Adds ``sum_<factor>``, ``n_<factor>`` and ``b_<factor>``, all null for an unseen level. Rows
        are exploded after the joins, so a downstream aggregation shuffles no duplicates. Assumes
        ``rows`` comes from the same ratings as the training data and so has the same hot levels.
        """
        runner = get_pass_runner(add_factor_columns(rows, self.sums), self.hot)
        lookups = []
        columns = {}
        for factor, table in self.sums.items():
            name, sum_cols = factor.name, self._sums(factor)
            packed_sql = f"array({', '.join(sum_cols)})"
            sum_sql = f"sums_{name}[_penalty]"
            if len(sum_cols) == 1:
                packed_sql, sum_sql = sum_cols[0], f"sums_{name}"
            lookup_exprs = f"n AS n_{name}", f"{packed_sql} AS sums_{name}"
            lookups.append(runner.lookup(factor, table, *lookup_exprs))
            columns[f"sum_{name}"] = F.expr(sum_sql)
            columns[f"b_{name}"] = F.expr(f"{sum_sql} / (n_{name} + lam)")
        grid_sql = f"posexplode({double_array_sql(self.penalties)}) AS (_penalty, lam)"
        return runner.join(lookups).selectExpr("*", grid_sql).withColumns(columns)

    def subtract(
        self, rows: DataFrame, base_sql: str, factors: Sequence[Factor]
    ) -> tuple[DataFrame, list[str]]:
        """Join the stages of ``factors`` to the training rows.

        Returns the joined rows and, per penalty, the SQL for ``base_sql`` minus those effects.
        """
        runner, lookups, residuals = (
            get_pass_runner(rows, self.hot),
            [],
            [base_sql] * len(self.penalties),
        )
        for factor in factors:
            name, sum_cols = factor.name, self._sums(factor)
            if len(sum_cols) < len(self.penalties):
                # The count and sum give the effect for every penalty and keep shuffled rows narrow.
                columns = [f"n AS {name}_n", f"sum_0 AS {name}_sum"]
                effects = [
                    f"{name}_sum / ({name}_n + {double(lam)})" for lam in self.penalties
                ]
            else:
                effects = [f"{name}_{i}" for i in range(len(sum_cols))]
                columns = [
                    f"{sum_col} / (n + {double(lam)}) AS {effect}"
                    for sum_col, lam, effect in zip(sum_cols, self.penalties, effects)
                ]
            lookups.append(runner.lookup(factor, self.sums[factor], *columns))
            residuals = [
                f"{residual} - {effect}" for residual, effect in zip(residuals, effects)
            ]
        return runner.join(lookups), residuals

    def with_stage(self, factor: Factor, sums: DataFrame) -> GridFit:
        """Return a copy of this fit with a stage appended."""
        return replace(self, sums={**self.sums, factor: sums})

    def _sums(self, factor: Factor) -> list[str]:
        return [name for name in self.sums[factor].columns if name.startswith("sum_")]


def fit_effects(
    rows: DataFrame,
    factors: Sequence[Factor],
    lam: float = DEFAULT_PENALTY,
    mu: float | None = None,
) -> EffectModel:
    """Fit ``factors`` in order. ``mu`` defaults to the mean rating of ``rows``."""
    return fit_grid(rows, factors, [lam], mu).at(lam)


def fit_separately(
    rows: DataFrame,
    factors: Sequence[Factor],
    penalties: Sequence[float] = (DEFAULT_PENALTY,),
    mu: float | None = None,
) -> GridFit:
    """Fit each factor independently on the centred ratings, in a single pass."""
    if not factors or not penalties or min(penalties) < 0:
        raise ValueError(
            "a fit needs at least one factor and one penalty, and none below 0"
        )
    totals = get_pass_runner(rows).sums([], {factor: ["rating"] for factor in factors})
    if mu is None:
        mu = totals[factors[0]].selectExpr("sum(sum_0) / sum(n)").first()[0]
    centred = F.expr(f"sum_0 - n * {double(mu)}")
    return GridFit(
        mu, penalties, {f: t.withColumn("sum_0", centred) for f, t in totals.items()}
    )


def fit_grid(
    rows: DataFrame,
    factors: Sequence[Factor],
    penalties: Sequence[float],
    mu: float | None = None,
) -> GridFit:
    """Fit ``factors`` in order for every penalty, with one aggregation per stage."""
    rows = add_factor_columns(rows, factors)
    fit = fit_separately(rows, factors[:1], penalties, mu)
    remaining = list(factors[1:])
    while any(factor.grows for factor in remaining):
        if _should_repartition_by_level(fit, rows, remaining):
            return _add_stages_repartitioned(fit, rows, remaining)
        fit = _add_stages(fit, rows, [remaining.pop(0)])
    return _add_stages(fit, rows, remaining) if remaining else fit


def extend_fit(
    model: EffectModel, rows: DataFrame, factors: Sequence[Factor]
) -> EffectModel:
    """Fit additional stages on the training rows of ``model``, keeping its existing stages."""
    sums = {
        f: t.selectExpr(f.column, "n", "resid_sum AS sum_0")
        for f, t in model.tables.items()
    }
    fit = GridFit(model.mu, [model.lam], sums)
    return _add_stages(fit, add_factor_columns(rows, factors), factors).at(model.lam)


def _add_stages(fit: GridFit, rows: DataFrame, factors: Sequence[Factor]) -> GridFit:
    """Append several stages while joining the existing ones to the rows only once.

    The shuffles come from joining item and user effects. Sums are linear, so a single join yields
    the residual sums of all new factors. Each new stage is then adjusted for the new stages before
    it, which needs only their small tables.
    """
    joined, residuals = fit.subtract(rows, f"rating - {double(fit.mu)}", list(fit.sums))
    key = get_pass_runner(rows).key(factors[0])
    if BLOCK_COLUMN in key and len(factors) == 1 and len(residuals) > 1:
        # Per-user sums are larger than the ratings, so compute them on demand within each block.
        return fit.with_stage(
            factors[0], joined.groupBy(*key).agg(*build_count_and_sum_aggs(residuals))
        )
    if factors[0].grows and len(residuals) > 1 and has_many_splits(rows):
        # Map-side aggregation would not reduce the row count, and would add a column per penalty.
        (hot_keys,) = HotKeys.in_rows(rows, [[factors[0].column]])
        joined = hot_keys.bring_together(joined)
    shared_sums = get_pass_runner(joined).sums(
        [], {factor: residuals for factor in factors}
    )
    return _add_stages_from_shared_sums(fit, rows, shared_sums)


def _should_repartition_by_level(
    fit: GridFit, rows: DataFrame, factors: Sequence[Factor]
) -> bool:
    """Return whether to repartition the rows by the first factor.

    It must be the only high-cardinality factor, with sums costly to shuffle and no hot levels.
    """
    first, *remaining = factors
    if any(factor.grows for factor in remaining) or not (
        remaining or len(fit.penalties) > 1
    ):
        return False
    if BLOCK_COLUMN in rows.columns or not is_large(rows):
        return False
    for factor, sums in fit.sums.items():
        fit.hot.of(factor, sums)
    return not fit.hot.in_rows(first, rows).digests


def _add_stages_repartitioned(
    fit: GridFit, rows: DataFrame, factors: Sequence[Factor]
) -> GridFit:
    """Append a high-cardinality stage and the small ones after it, with one shuffle by its level.

    With a single penalty, a window function subtracts each level's effect from its rows. With a
    grid, a level's sums are larger than its rows, so the rows are materialized in buckets instead
    and aggregated on demand without another shuffle.
    """
    first, *remaining = factors
    n_partitions = choose_num_partitions(rows)
    centred = f"rating - {double(fit.mu)}"
    # Broadcast effects are joined after the shuffle, which keeps the shuffled rows narrow.
    can_broadcast = all(map(fits_broadcast, fit.sums.values()))
    source = rows.repartition(n_partitions, first.column) if can_broadcast else rows
    joined, residuals = fit.subtract(source, centred, list(fit.sums))
    joined = joined.drop(
        *set(rows.columns) - {"rating", *(factor.column for factor in factors)}
    )
    partitioned = (
        joined if can_broadcast else joined.repartition(n_partitions, first.column)
    )
    if len(fit.penalties) == 1:
        (residual,), window_sql = residuals, f"OVER (PARTITION BY {first.column})"
        effect = F.expr(
            f"sum({residual}) {window_sql} / (count(*) {window_sql} + {double(fit.penalties[0])})"
        )
        has_level = F.col(first.column).isNotNull() | F.lit(first.null_is_level)
        values = {
            first: residuals,
            **{factor: [f"{residual} - _effect"] for factor in remaining},
        }
        shared_sums = aggregate_by_level(
            partitioned.withColumn("_effect", F.when(has_level, effect)), values
        )
        return _add_stages_from_shared_sums(
            fit.with_stage(first, shared_sums.pop(first)), rows, shared_sums
        )

    bucketed = materialize_buckets(partitioned, first.column, n_partitions)
    fit = fit.with_stage(
        first, bucketed.groupBy(first.column).agg(*build_count_and_sum_aggs(residuals))
    )
    if not remaining:
        return fit
    joined, deltas = fit.subtract(bucketed, "0D", [first])
    adjusted = [f"{residual} + ({delta})" for residual, delta in zip(residuals, deltas)]
    return _add_stages_from_shared_sums(
        fit,
        rows,
        aggregate_by_level(joined, {factor: adjusted for factor in remaining}),
    )


def _add_stages_from_shared_sums(
    fit: GridFit, rows: DataFrame, shared_sums: Mapping[Factor, DataFrame]
) -> GridFit:
    """Append stages whose sums were all computed from the residuals of ``fit``."""
    factors = list(shared_sums)
    fit = fit.with_stage(factors[0], shared_sums[factors[0]])
    for position, factor in enumerate(factors[1:], start=1):
        fit = fit.with_stage(
            factor,
            _subtract_stage_effects(
                fit, rows, factors[:position], factor, shared_sums[factor]
            ),
        )
    return fit


def _subtract_stage_effects(
    fit: GridFit,
    rows: DataFrame,
    stages: Sequence[Factor],
    factor: Factor,
    sums: DataFrame,
) -> DataFrame:
    """Subtract the effects of ``stages``, summed per level, from a factor's residual ``sums``."""
    joined, deltas = fit.subtract(rows, "0D", stages)
    totals = joined.groupBy(factor.column).agg(
        *(F.expr(f"sum({delta}) AS change_{i}") for i, delta in enumerate(deltas))
    )
    adjusted_sums = [f"sum_{i} + change_{i} AS sum_{i}" for i in range(len(deltas))]
    combined = factor.lookup(sums, *sums.columns[1:]).join_to(totals)
    return materialize(combined.selectExpr(factor.column, "n", *adjusted_sums))


def fit_candidates(
    residuals: DataFrame, factors: Sequence[Factor], lam: float = DEFAULT_PENALTY
) -> dict[Factor, DataFrame]:
    """Return each factor's effect table as a candidate next stage, fitted on ``residual``."""
    sums = get_pass_runner(residuals).sums(
        [], {factor: ["residual"] for factor in factors}
    )
    return {
        f: build_effect_table(t, f, "sum_0", lam, get_block_columns(t))
        for f, t in sums.items()
    }
