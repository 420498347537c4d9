"""The study's two nested splits: all rows into dev and validation, dev into train and test."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions import calendar
from halfstar.functions.ratings import USER_ITEM_KEY
from halfstar.operators.joins import any_unseen, flag_unseen, union_all
from halfstar.operators.sampling import (
    HOLDOUT_FRACTION,
    RATING_SAMPLING_COLUMNS,
    SamplingColumns,
    flag_stratified_sample,
    get_sample_key_column,
    add_sample_keys,
)
from halfstar.sources.scratch import materialize

# Sampling seeds for the study's outer and inner splits.
HOLDOUT_SEED = 1
TUNING_SEED = 10221


@dataclass(frozen=True)
class Split:
    """A stratified split whose sampled rows were checked for keys missing from the training set.

    ``fit`` is the training set and ``held`` is the holdout set. ``unseen`` contains the sampled
    rows that failed the check, with a ``new_<key>`` flag per key. All three are cheap to scan.
    """

    fit: DataFrame
    held: DataFrame
    unseen: DataFrame


@dataclass(frozen=True)
class StudySplits:
    """The study's datasets. Models are tuned on train and test, then scored once on validation."""

    dev: DataFrame
    validation: DataFrame
    train: DataFrame
    test: DataFrame


@dataclass(frozen=True)
class SplitsWithDropped(StudySplits):
    """Study splits plus the ``dropped`` dev rows, which are in neither train nor test."""

    __slots__ = ("dropped",)  # Limits ``vars`` to the four main datasets

    dropped: DataFrame


@dataclass(frozen=True)
class SplitRule:
    """A table's sampling columns, and the keys whose held-out values must appear in training."""

    columns: SamplingColumns
    holdout_keys: Sequence[str]
    tuning_keys: Sequence[str]
    null_is_key: bool = False

    def holdout(
        self,
        df: DataFrame,
        seed: int = HOLDOUT_SEED,
        fraction: Fraction = HOLDOUT_FRACTION,
    ) -> Split:
        """Split into dev and validation, moving sampled rows with an unseen key back to dev."""
        split = self._checked_draw(df, self.holdout_keys, seed, fraction)
        return replace(
            split, fit=split.fit.unionByName(split.unseen.select(*split.fit.columns))
        )

    def tuning(
        self,
        dev_df: DataFrame,
        seed: int = TUNING_SEED,
        fraction: Fraction = HOLDOUT_FRACTION,
    ) -> Split:
        """Split into train and test, excluding sampled rows with an unseen key from both."""
        return self._checked_draw(dev_df, self.tuning_keys, seed, fraction)

    def _checked_draw(
        self, df: DataFrame, keys: Sequence[str], seed: int, fraction: Fraction
    ) -> Split:
        """Take a stratified sample and separate out the sampled rows with unseen keys.

        Only sampled rows are joined and materialized; the rest remain a lazy filter on the input.
        """
        flagged_df = flag_stratified_sample(df, seed, fraction, self.columns).drop(
            "stratum"
        )
        unsampled_df, sampled_df = (
            flagged_df.filter(predicate).drop("held")
            for predicate in ("NOT held", "held")
        )
        checked_df = materialize(
            flag_unseen(sampled_df, unsampled_df, keys, self.null_is_key), "zstd"
        )
        is_unseen = any_unseen(keys)
        holdout_df = checked_df.filter(~is_unseen).select(*unsampled_df.columns)
        return Split(unsampled_df, holdout_df, checked_df.filter(is_unseen))


RATING_SPLIT_RULE = SplitRule(
    RATING_SAMPLING_COLUMNS, USER_ITEM_KEY, [*USER_ITEM_KEY, "date"]
)


def build_holdout_split(
    df: DataFrame, seed: int = HOLDOUT_SEED, fraction: Fraction = HOLDOUT_FRACTION
) -> Split:
    """Split into dev and validation. Sampled rows with an unseen user or item move back to dev."""
    return RATING_SPLIT_RULE.holdout(df, seed, fraction)


def build_tuning_split(
    dev_df: DataFrame, seed: int = TUNING_SEED, fraction: Fraction = HOLDOUT_FRACTION
) -> Split:
    """Add a ``date`` column and split into train and test.

    Sampled rows with an unseen user, item or date are excluded from both sets.
    """
    return RATING_SPLIT_RULE.tuning(
        dev_df.withColumn("date", calendar.date(F.col("ts"))), seed, fraction
    )


def build_nested_splits(
    df: DataFrame, holdout_seed: int = HOLDOUT_SEED, tuning_seed: int = TUNING_SEED
) -> tuple[Split, Split]:
    """Return the holdout split and its dev set's tuning split, materializing ``df`` only once."""
    materialized_df = materialize(
        add_sample_keys(df, holdout_seed, tuning_seed), "zstd"
    )
    outer = build_holdout_split(materialized_df, holdout_seed)
    outer_dfs = (
        split_df.drop(get_sample_key_column(tuning_seed))
        for split_df in vars(outer).values()
    )
    return Split(*outer_dfs), build_tuning_split(outer.fit, tuning_seed)


def build_study_splits(
    df: DataFrame, holdout_seed: int = HOLDOUT_SEED, tuning_seed: int = TUNING_SEED
) -> SplitsWithDropped:
    """Build the dev, validation, train and test sets, preserving any extra input columns."""
    outer, inner = build_nested_splits(df, holdout_seed, tuning_seed)
    return SplitsWithDropped(outer.fit, outer.held, inner.fit, inner.held, inner.unseen)


def labelled(**split_dfs: DataFrame) -> DataFrame:
    """Union the DataFrames, adding a ``split`` column with each one's keyword name."""
    return union_all(
        df.withColumn("split", F.lit(name)) for name, df in split_dfs.items()
    )


def compute_split_coverage(
    train_df: DataFrame, holdout_df: DataFrame
) -> tuple[int, int]:
    """Return the total row count and the number of users and items only in ``holdout_df``."""
    entities_df = (
        labelled(fit=train_df, held=holdout_df)
        .unpivot("split", USER_ITEM_KEY, "key", "id")
        .groupBy("key", "id")
        .agg(F.count("*").alias("n"), F.expr("bool_and(split = 'held') AS unseen"))
    )
    n_rows, n_unseen = entities_df.selectExpr(
        "sum(n) FILTER (WHERE key = 'user_id')", "count_if(unseen)"
    ).first()
    return n_rows or 0, n_unseen
