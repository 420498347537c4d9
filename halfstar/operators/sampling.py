"""Deterministic, exact-size stratified sampling on a numeric column, by default the rating.

Within a stratum, rows are sampled in the order of a seeded hash. No full sort is needed: the
cutoff hash is found by counting, and every other row is compared with it.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.literals import double
from halfstar.functions.ratings import MAX_RATING, MIN_RATING
from halfstar.operators.partitioning import repeat_rows
from halfstar.operators.selection import ValueRange, compute_order_statistics
from halfstar.sources.scratch import materialize

# The fraction sampled from each stratum, and the quantiles at which the strata begin.
HOLDOUT_FRACTION = Fraction(1, 10)
QUARTILES = (0.0, 0.25, 0.5, 0.75)

# A row's sample key is the integer value of its hash's leading hex digits. Seven digits fit in
# 32 bits and leave few enough collisions that the full hash can break the remaining ties.
SAMPLE_KEY_DIGITS = 7


@dataclass(frozen=True)
class SamplingColumns:
    """The finite numeric column to stratify on, and the identity columns used to hash each row."""

    target: str
    identity: tuple[str, ...]

    def digest(self, seed: int) -> Column:
        return F.md5(F.concat_ws("|", F.lit(str(seed)), *self.identity))


RATING_SAMPLING_COLUMNS = SamplingColumns("rating", ("user_id", "item_id", "ts"))


@dataclass(frozen=True)
class Strata:
    """Right-closed intervals of ``target``, with their cut points and row counts."""

    target: str
    cuts: tuple[float, ...]
    sizes: tuple[int, ...]

    def number(self) -> Column:
        """Return the 0-based index of the row's stratum."""
        return self.choose({stratum: stratum for stratum in range(len(self.cuts) + 1)})

    def choose(self, values: Mapping[int, int]) -> Column:
        """Map the row's stratum to its entry in ``values``, defaulting to -1."""
        case_sql = str(values.get(len(self.cuts), -1))
        for stratum, cut in reversed(list(enumerate(self.cuts))):
            case_sql = f"if(`{self.target}` <= {double(cut)}, {values.get(stratum, -1)}, {case_sql})"
        return F.expr(case_sql)


def compute_quartile_strata(df: DataFrame, target_col: str = "rating") -> Strata:
    """Stratify a column at its exact, linearly interpolated quartiles, merging equal cut points."""

    def get_quartile_ranks(n: Column) -> list[Column]:
        return [
            round_fn((n - 1) * quantile)
            for quantile in QUARTILES
            for round_fn in (F.floor, F.ceil)
        ]

    null_flag = F.isnull(target_col).cast("int")
    rating_range = (MIN_RATING, MAX_RATING)
    values = F.col(target_col).cast("double")
    stats_by_rank = compute_order_statistics(
        df, null_flag, values, get_quartile_ranks, {0: rating_range}
    ).get(0)
    if stats_by_rank is None:
        return Strata(target_col, (), ())

    cuts = []
    end_ranks = []
    n = stats_by_rank[0].n
    previous = stats_by_rank[0].value
    for position in ((n - 1) * quantile for quantile in QUARTILES):
        lower = stats_by_rank[math.floor(position)]
        upper = stats_by_rank[math.ceil(position)]
        quartile = lower.value + position % 1 * (upper.value - lower.value)
        if quartile > previous:
            cuts.append(quartile)
            end_ranks.append(lower.stop)
        previous = quartile
    sizes = [end - start for start, end in pairwise([0, *end_ranks, n])]
    return Strata(target_col, tuple(cuts), tuple(sizes))


def compute_sample_size(n: Column, fraction: Fraction = HOLDOUT_FRACTION) -> Column:
    """Return the sample size for ``n`` rows: ceil(fraction * n)."""
    dividend = n * fraction.numerator + (fraction.denominator - 1)
    return F.call_function("div", dividend, F.lit(fraction.denominator))


def get_sample_key_column(seed: int) -> str:
    """Return the name of the sample key column for this seed."""
    return f"_ticket_{seed}".replace("-", "minus_")


def add_sample_keys(
    df: DataFrame, *seeds: int, columns: SamplingColumns = RATING_SAMPLING_COLUMNS
) -> DataFrame:
    """Add a sample key per seed. Once the result is materialized, sampling need not copy it."""
    prefixes = {
        get_sample_key_column(s): F.substring(columns.digest(s), 1, SAMPLE_KEY_DIGITS)
        for s in seeds
    }
    return df.withColumns(
        {name: F.conv(prefix, 16, 10).cast("int") for name, prefix in prefixes.items()}
    )


def flag_stratified_sample(
    df: DataFrame,
    seed: int,
    fraction: Fraction = HOLDOUT_FRACTION,
    columns: SamplingColumns = RATING_SAMPLING_COLUMNS,
) -> DataFrame:
    """Add ``stratum`` and ``held``, which is true for exactly ceil(fraction * n) rows per stratum.

    The sample depends only on row values, not on order or partitioning. ``df`` is hashed and
    materialized once, unless already materialized with its sample keys. The result is cheap to scan.
    """
    if not 0 < fraction <= 1:
        raise ValueError(
            f"the share to draw must be above 0 and at most 1, not {fraction}"
        )
    if get_sample_key_column(seed) not in df.columns:
        df = materialize(add_sample_keys(df, seed, columns=columns))
    strata = compute_quartile_strata(df, columns.target)
    df = df.withColumn("stratum", strata.number())
    sample_key = F.col(get_sample_key_column(seed))

    estimated_ranges = {
        stratum: _estimate_cutoff_range(n, fraction)
        for stratum, n in enumerate(strata.sizes)
        if n
    }
    stats_by_stratum = compute_order_statistics(
        df,
        F.col("stratum"),
        sample_key,
        lambda n: [compute_sample_size(n, fraction) - 1],
        estimated_ranges,
    )
    cutoffs, tied_cutoffs, tie_quotas = {}, {}, {}
    for stratum, stats_by_rank in stats_by_stratum.items():
        (cutoff,) = stats_by_rank.values()
        cutoffs[stratum] = cutoff.value
        if cutoff.rank + 1 < cutoff.stop:
            tied_cutoffs[stratum] = cutoff.value
            tie_quotas[stratum] = cutoff.rank + 1 - cutoff.start

    flagged_df = df.withColumn("held", sample_key <= strata.choose(cutoffs))
    if tie_quotas:
        is_tied = sample_key == strata.choose(tied_cutoffs)
        order_cols = [columns.digest(seed), F.col(columns.target)]
        resolved_df = _break_ties(
            df.filter(is_tied), order_cols, strata.choose(tie_quotas)
        )
        flagged_df = flagged_df.filter(~is_tied).unionByName(resolved_df)
    return flagged_df.drop(get_sample_key_column(seed))


def _estimate_cutoff_range(n: int, fraction: Fraction) -> ValueRange:
    """Estimate cutoff bounds as a few standard deviations around ``fraction``; keys are uniform."""
    margin = 4 * math.sqrt(fraction * (1 - fraction) / n) + 4 / n
    return (fraction - margin) * 16**SAMPLE_KEY_DIGITS, (
        fraction + margin
    ) * 16**SAMPLE_KEY_DIGITS


def _break_ties(
    tied_df: DataFrame, order_cols: Sequence[Column], quota: Column
) -> DataFrame:
    """Fill each stratum's remaining ``quota`` from the rows tied at its cutoff key.

    Duplicates are ranked as one row with a count, so any number of them can straddle the cutoff.
    """
    n_copies = F.col("_copies")
    window = Window.partitionBy("stratum").orderBy(*order_cols, *tied_df.columns)
    n_preceding = F.sum(n_copies).over(window) - n_copies
    n_sampled = F.greatest(F.lit(0), F.least(n_copies, quota - n_preceding))
    split_counts_df = (
        tied_df.groupBy(*tied_df.columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn("_n_held", n_sampled)
        .withColumn("held", F.explode(F.lit([True, False])))
        .withColumn("_copies", F.expr("if(held, _n_held, _copies - _n_held)"))
        .drop("_n_held")
    )
    return materialize(repeat_rows(split_counts_df, "_copies"))
