"""Statistical randomness tests for tokens, implemented in pure Spark SQL.

Each test returns a p-value under the null hypothesis that the token was drawn uniformly from its
encoding's alphabet. Random keys therefore get p-values distributed uniformly between 0 and 1,
while words, identifiers and padding get p-values near 0.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.sources.tables import create_summary_df

# Smallest alphabet first: a token is assigned the first encoding that covers all its symbols.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "_-",
}
SYMBOL_CLASSES = (ascii_lowercase, ascii_uppercase, digits + "+/_-")

# Candidate p-value thresholds. Very few non-random tokens score above the first.
CUTS = (0.1, 0.05, 0.02, 0.01, 0.005, 0.002, 0.001)


def with_randomness_scores(df: DataFrame) -> DataFrame:
    """Add the detected ``encoding`` and combined ``p_value`` of each ``token``.

    Rows whose token matches no encoding are dropped.
    """
    token = F.col("token")
    encoding_matches = [
        F.when(token.rlike(rf"\A[{symbols}]+\z"), name)
        for name, symbols in ALPHABETS.items()
    ]
    class_counts = [_count(token, symbols) for symbols in SYMBOL_CLASSES]
    classified = df.withColumns(
        {"encoding": F.coalesce(*encoding_matches), "classes": F.array(*class_counts)}
    )
    alphabet_rows = [
        (
            name,
            symbols,
            [
                len(set(symbols) & set(symbol_class)) / len(symbols)
                for symbol_class in SYMBOL_CLASSES
            ],
        )
        for name, symbols in ALPHABETS.items()
    ]
    schema = "encoding STRING, alphabet STRING, shares ARRAY<DOUBLE>"
    joined = classified.join(
        F.broadcast(create_summary_df(df.sparkSession, alphabet_rows, schema)),
        "encoding",
    )
    p_values = [
        _symbol_uniformity_test(),
        _class_uniformity_test(),
        _runs_test(),
        _serial_correlation_test(),
    ]
    neg_log_sum = -reduce(add, [F.log(F.greatest(p, F.lit(1e-100))) for p in p_values])
    scored = joined.withColumn("surprise", neg_log_sum)
    return scored.select(
        *df.columns,
        "encoding",
        _fisher_combined_p_value(len(p_values)).alias("p_value"),
    )


def filter_random_tokens(scored: DataFrame, false_discovery_rate: float) -> DataFrame:
    """Filter materialized :func:`with_randomness_scores` output to tokens classified as random.

    Statistical power depends on token length, so a threshold is chosen per encoding and log2 length
    bucket, using all tokens in that stratum. The count above the first threshold estimates the
    number of truly random tokens (Storey's estimator), and hence the expected count above each
    lower threshold. Any excess counts as false discoveries. The lowest threshold that stays within
    ``false_discovery_rate`` is applied.
    """
    stratum_keys = ["encoding", "length_class"]
    stratified = scored.withColumn("length_class", F.floor(F.log2(F.length("token"))))
    exploded = stratified.withColumn("cut", F.explode(F.lit(list(CUTS))))
    counts = exploded.groupBy(*stratum_keys, "cut").agg(
        F.expr("count_if(p_value >= cut) AS passed")
    )
    n_random = (F.min("passed").over(Window.partitionBy(*stratum_keys)) + 1) / (
        1 - CUTS[0]
    )
    excess_counts = counts.withColumn(
        "excess", F.col("passed") - n_random * (1 - F.col("cut"))
    )
    within_fdr = excess_counts.filter(
        F.col("excess") <= false_discovery_rate * F.col("passed")
    )
    # Safe to broadcast: at most one row for each encoding and each of the 31 length buckets.
    thresholds = F.broadcast(
        within_fdr.groupBy(*stratum_keys).agg(F.min("cut").alias("cut"))
    )
    return (
        stratified.join(thresholds, stratum_keys)
        .filter("p_value >= cut")
        .select(*scored.columns)
    )


def _symbol_uniformity_test() -> Column:
    """Return the chi-squared p-value for individual symbol frequencies."""
    n, k = F.length("token"), F.length("alphabet")
    sum_of_squares = F.aggregate(
        F.split("alphabet", ""),
        F.lit(0.0),
        lambda acc, symbol: acc
        + F.pow(n - F.length(F.replace(F.col("token"), symbol)), 2),
    )
    return _chi_squared_tail(sum_of_squares * k / n - n, k - 1)


def _class_uniformity_test() -> Column:
    """Return the chi-squared p-value for symbol class frequencies; effective on short tokens too."""
    n = F.length("token")
    terms = F.zip_with(
        "classes", "shares", lambda c, p: F.try_divide(F.pow(c - n * p, 2), n * p)
    )
    non_null_terms = F.array_compact(terms)
    return _chi_squared_tail(_array_sum(non_null_terms), F.size(non_null_terms) - 1)


def _runs_test() -> Column:
    """Return the two-sided p-value for the number of transitions between symbol classes."""
    n = F.length("token").cast("double")
    n_runs = F.regexp_count(
        "token",
        F.lit("|".join(f"[{symbol_class}]+" for symbol_class in SYMBOL_CLASSES)),
    )
    pair_match_prob = _array_sum(F.transform("shares", lambda p: p * p))
    triple_match_prob = _array_sum(F.transform("shares", lambda p: p * p * p))
    mean = (n - 1) * (1 - pair_match_prob)
    variance = mean * pair_match_prob + 2 * (n - 2) * (
        triple_match_prob - pair_match_prob * pair_match_prob
    )
    return 2 * _normal_tail(F.abs(n_runs - 1 - mean) / F.sqrt(variance))


def _serial_correlation_test() -> Column:
    """Return the two-sided p-value for lag-1 autocorrelation of the symbols' alphabet positions."""
    n, k = F.length("token"), F.length("alphabet")
    centred = F.transform(
        F.split("token", ""),
        lambda symbol: F.position(symbol, F.col("alphabet")) - (k + 1) / 2,
    )
    products = F.zip_with(
        F.slice(centred, 1, n - 1), F.slice(centred, 2, n), lambda a, b: a * b
    )
    return 2 * _normal_tail(
        F.abs(_array_sum(products)) * 12 / (k * k - 1) / F.sqrt(n - 1)
    )


def _fisher_combined_p_value(n_tests: int) -> Column:
    """Combine p-values by Fisher's method, given the sum of their negative logs in ``surprise``."""
    terms = [F.pow("surprise", i) / math.factorial(i) for i in range(n_tests)]
    return F.exp(-F.col("surprise")) * reduce(add, terms)


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Return the chi-squared upper tail probability, by the Wilson-Hilferty approximation."""
    variance = 2 / (9 * degrees_of_freedom)
    return _normal_tail(
        (F.cbrt(statistic / degrees_of_freedom) - 1 + variance) / F.sqrt(variance)
    )


def _normal_tail(z: Column) -> Column:
    """Return the standard normal upper tail probability, by Page's logistic approximation."""
    tails = F.transform(
        F.array(z), lambda x: 1 / (1 + F.exp(1.5976 * x + 0.070566 * x * x * x))
    )
    return tails[0]


def _count(token: Column, symbols: str) -> Column:
    return F.length(token) - F.length(F.translate(token, symbols, ""))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
