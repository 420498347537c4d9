"""Compute equal-width histograms for several series at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.operators.joins import lookup
from halfstar.operators.partitioning import prepare_for_join
from halfstar.sources.scratch import materialize

# The bin width of a series whose values are all equal.
ZERO_RANGE_BIN_WIDTH = 0.1

# A value at most this many bin widths above a bin edge is assigned to the lower bin.
EDGE_TOLERANCE = 1e-8


def compute_histograms(values: DataFrame, bins: int) -> DataFrame:
    """Bin ``(series, value)`` rows into ``(series, bin, lo, hi, n)``, including empty bins.

    Each series' range spans ``bins - 1`` bin widths. Bins are centred on multiples of the width
    and closed on the right.
    """
    if bins < 2:
        raise ValueError(f"a histogram needs at least two bins, not {bins}")
    value_counts = materialize(
        values.groupBy("series", "value").agg(F.count("*").alias("n"))
    )

    low, high = F.min("value"), F.max("value")
    width = F.when(high > low, (high - low) / (bins - 1)).otherwise(
        ZERO_RANGE_BIN_WIDTH
    )
    origin = width / 2 + F.floor((low - width / 2) / width) * width
    bin_specs = value_counts.groupBy("series").agg(
        width.alias("width"), origin.alias("origin"), high.alias("high")
    )
    bin_specs = prepare_for_join(bin_specs)

    binned = lookup(value_counts, bin_specs, "series").withColumn(
        "bin", _bin_index(F.col("value"))
    )
    all_bins = bin_specs.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), _bin_index(F.col("high"))))
    )
    lo = F.col("origin") + F.col("bin") * F.col("width")
    return (
        binned.unionByName(all_bins.withColumn("n", F.lit(0)), allowMissingColumns=True)
        .groupBy("series", "bin", "origin", "width")
        .agg(F.sum("n").alias("n"))
        .select("series", "bin", lo.alias("lo"), (lo + F.col("width")).alias("hi"), "n")
    )


def _bin_index(value: Column) -> Column:
    bin_offset = (value - F.col("origin")) / F.col("width")
    return F.greatest(F.lit(0), F.ceil(bin_offset - EDGE_TOLERANCE) - 1).cast("int")
