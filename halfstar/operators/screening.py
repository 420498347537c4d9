"""Flag known keys without shuffling rows whose keys are definitely unknown.

A Bloom filter uses 1.5 bytes per key, so it can be broadcast when the key set cannot. It has
no false negatives, and an exact join removes its few false positives.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.joins import Lookup, join_lookups
from halfstar.session import run_concurrently
from halfstar.sources.scratch import materialize

# A key sets one bit in each 64-bit word of one block. The false positive rate is about 1 in 250.
WORDS_PER_BLOCK = 8
BITS_PER_KEY = 12

# Caps the filter at 32 MB, enough for 22 million keys. More keys raise the false positive rate.
MAX_BLOCKS = 2**19


@dataclass(frozen=True)
class BloomFilter:
    """A split block Bloom filter over one column, with its materialized distinct ``keys``."""

    keys: DataFrame
    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> BloomFilter:
        """Build a filter from the non-null values of a column."""
        keys_df = materialize(
            rows.select(column).filter(F.col(column).isNotNull()).distinct()
        )
        required_blocks = math.ceil(
            keys_df.count() * BITS_PER_KEY / (64 * WORDS_PER_BLOCK)
        )
        n_blocks = min(max(required_blocks, 1), MAX_BLOCKS)
        block_sql, bit_masks = _build_bit_position_sql(keys_df, n_blocks)
        word_aggs = (
            F.expr(f"bit_or({mask}) AS _word_{i}") for i, mask in enumerate(bit_masks)
        )
        return cls(
            keys_df,
            materialize(keys_df.groupBy(F.expr(block_sql)).agg(*word_aggs)),
            n_blocks,
        )

    def screen(self, rows: DataFrame, flag_col: str) -> DataFrame:
        """Set ``flag_col`` to false where the row's key is definitely not in the filter."""
        block_sql, bit_masks = _build_bit_position_sql(self.keys, self.n_blocks)
        all_bits_set = " AND ".join(
            f"(_word_{i} & {mask}) != 0" for i, mask in enumerate(bit_masks)
        )
        probed_df = rows.selectExpr("*", block_sql).join(
            F.broadcast(self.blocks), "_block", "left"
        )
        might_contain = F.expr(f"coalesce({flag_col} AND {all_bits_set}, false)")
        return probed_df.withColumn(flag_col, might_contain).select(*rows.columns)


def flag_known(
    rows: DataFrame, reference_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``known``: whether the row's values in ``columns`` each occur in ``reference_df``.

    Nulls never match. ``rows`` is scanned more than once, and only rows that pass every
    column's Bloom filter enter the exact joins.
    """
    filters = run_concurrently(
        rows.sparkSession, *(partial(BloomFilter.of, reference_df, c) for c in columns)
    )
    flagged_df = rows.withColumn("known", F.lit(True))
    lookups = []
    for column, bloom in zip(columns, filters):
        flagged_df = bloom.screen(flagged_df, "known")
        lookups.append(
            Lookup(bloom.keys.withColumn(f"_has_{column}", F.lit(True)), [column])
        )
    all_keys_match = F.expr(
        " AND ".join(f"_has_{column} IS NOT NULL" for column in columns)
    )
    checked_df = join_lookups(flagged_df.filter("known"), lookups).withColumn(
        "known", all_keys_match
    )
    rejected_df = flagged_df.filter("NOT known").withColumn("known", F.lit(False))
    return checked_df.select(*flagged_df.columns).unionByName(rejected_df)


def _build_bit_position_sql(keys_df: DataFrame, n_blocks: int) -> tuple[str, list[str]]:
    """Build SQL for a key's block and per-word bit masks. Hashes depend on type, hence the cast."""
    ((column, dtype),) = keys_df.dtypes
    hash_sql = f"xxhash64(try_cast(`{column}` AS {dtype}))"
    offsets = (
        f"int(shiftright({hash_sql}, {6 * i}) & 63)" for i in range(WORDS_PER_BLOCK)
    )
    bit_masks = [f"shiftleft(1L, {offset})" for offset in offsets]
    return f"pmod(xxhash64({hash_sql}), {n_blocks}) AS _block", bit_masks
