"""Build a suffix array over sequences of lines and find repeated runs, using only Spark SQL.

A unique line cannot be part of a repeat, so a suffix ends at the next unique line. This reduces
each document to segments of repeated lines, and every line in a segment starts a suffix.

The array is built by prefix doubling. Level ``k`` ranks suffixes by their first ``2 ** k`` lines.
The next level ranks the pairs of each suffix's rank and the rank ``2 ** k`` lines ahead, until the
longest segment is covered. Suffixes with a common prefix then form one interval of the array.

Both sides of each step's joins grow with the corpus, so they use sort-merge joins, never broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from halfstar.llm.rows import DOC_KEY, first_occurrence
from halfstar.operators.joins import lookup, union_all
from halfstar.session import get_shuffle_partitions
from halfstar.sources.scratch import materialize, release

# Lines are keyed by two 64-bit hashes, because a single hash would often collide at a trillion lines.
LINE_KEY = ("line_id", "line_check")

POSITION_KEY = (*DOC_KEY, "n")
SUFFIX_COLUMNS = (*POSITION_KEY, "slot", "remaining")
END_OF_SEGMENT = -(2**63)

# Higher levels involve few suffixes. A step with at most this many runs in a single partition,
# because each of its shuffles would otherwise wait on every partition while moving almost no data.
FEW_SUFFIXES = 20_000


class MinRunSize(NamedTuple):
    """Minimum line and character counts for a run. Both must be met."""

    lines: int
    chars: int


def find_longest_previous_matches(
    lines: DataFrame, enough: MinRunSize | None = None
) -> DataFrame:
    """Find the longest run starting at each line that also starts at an earlier position.

    ``lines`` is a materialized table ``(doc, digest, n, *LINE_KEY, chars)``, where ``n`` is the line
    number within a document. Returns ``(doc, digest, n, lines, chars)`` for runs of at least one line.

    If ``enough`` is given, the search is limited to the depth at which all runs meet that minimum
    size. A longer run may then be returned as overlapping pieces that each meet the minimum.
    """
    levels = build_rank_levels(lines)
    suffixes = suffix_array(levels)
    full_matches = suffixes.filter("NOT earliest").selectExpr(
        *POSITION_KEY, "remaining AS lines", "chars"
    )
    max_level = (
        len(levels) - 1
        if enough is None
        else _highest_level_below_threshold(levels, enough)
    )
    partial_matches = _find_deepest_intervals(
        suffixes.filter("earliest"), levels, max_level
    )
    release(*levels)
    return full_matches.unionByName(partial_matches)


def build_rank_levels(lines: DataFrame) -> list[DataFrame]:
    """Materialize each prefix-doubling level. A fully covered segment is omitted from later levels."""
    sorted_repeats = (
        lines.groupBy(*LINE_KEY).count().filter("count > 1").orderBy(*LINE_KEY)
    )
    line_ranks = materialize(
        sorted_repeats.select(*LINE_KEY, F.monotonically_increasing_id().alias("rank"))
    )
    candidates = (
        lookup(lines, line_ranks, *LINE_KEY)
        .dropna(subset="rank")
        .drop(*LINE_KEY)
        .distinct()
    )
    levels = [_materialize_level(_build_initial_suffixes(candidates), 1)]
    release(line_ranks)
    last_level = F.length(F.bin(F.col("stretch") - 1))
    counts_by_last_level = dict(
        levels[0].filter("stretch > 1").groupBy(last_level).count().collect()
    )
    for k in range(max(counts_by_last_level, default=0)):
        span = 2**k
        n_active = sum(n for last, n in counts_by_last_level.items() if last > k)
        active = _single_partition_if_small(
            levels[k].filter(F.col("stretch") > span), n_active
        )
        next_level = _with_sort_rank(active, ["rank", "next"]).selectExpr(
            *POSITION_KEY,
            "chars + next_chars AS chars",
            "stretch",
            "remaining",
            "slot AS rank",
            f"if(remaining > {span}, array_append(ranks, slot), NULL) AS ranks",
        )
        levels.append(_materialize_level(next_level, 2 * span))
    return levels


def suffix_array(levels: Sequence[DataFrame]) -> DataFrame:
    """Materialize each suffix with its sort rank (``slot``) and first-occurrence flag (``earliest``).

    Equal suffixes share a slot. Each suffix is read from the first level that fully covers it and
    is sorted by its ranks up to that level.
    """
    covered_suffixes = union_all(
        level.filter(F.col("remaining").between(2**k // 2 + 1, 2**k))
        for k, level in enumerate(levels)
    )
    return materialize(
        _with_sort_rank(
            covered_suffixes.select(*POSITION_KEY, "remaining", "chars", "ranks"),
            ["ranks"],
        )
    )


def _build_initial_suffixes(lines: DataFrame) -> DataFrame:
    """Return the suffixes ranked by their first line, with their segment and suffix lengths."""
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("n")
    segment_window = Window.partitionBy(*DOC_KEY, "skipped")
    return lines.withColumn(
        "skipped", F.col("n") - F.row_number().over(doc_window)
    ).select(
        *POSITION_KEY,
        "chars",
        F.count("*").over(segment_window).alias("stretch"),
        (F.max("n").over(segment_window) - F.col("n") + 1).alias("remaining"),
        "rank",
        F.array("rank").alias("ranks"),
    )


def _materialize_level(suffixes: DataFrame, span: int) -> DataFrame:
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("n")
    has_next = F.col("remaining") > span
    lookahead_cols = {
        "next": F.when(has_next, F.lead("rank", span).over(doc_window)).otherwise(
            END_OF_SEGMENT
        ),
        "next_chars": F.when(
            has_next, F.lead("chars", span).over(doc_window)
        ).otherwise(0),
    }
    return materialize(suffixes.withColumns(lookahead_cols))


def _highest_level_below_threshold(
    levels: Sequence[DataFrame], enough: MinRunSize
) -> int:
    """Return the highest level with a full span of lines smaller than ``enough``, or -1 if none."""
    spans = union_all(
        level.selectExpr(f"{k} AS level", f"{2**k} AS span", "remaining", "chars")
        for k, level in enumerate(levels)
    )
    is_below_threshold = (F.col("span") < enough.lines) | (
        F.col("chars") < enough.chars
    )
    short_spans = spans.filter("remaining >= span").filter(is_below_threshold)
    return short_spans.selectExpr("coalesce(max(level), -1)").first()[0]


def _find_deepest_intervals(
    distinct_suffixes: DataFrame, levels: Sequence[DataFrame], max_level: int
) -> DataFrame:
    """For each distinct suffix, find the depth of its deepest interval containing an earlier suffix.

    This is a binary search on the common prefix length: after matching the first line, each level
    from ``max_level`` down tries to extend the match by its span.
    """
    rank_counts = (
        distinct_suffixes.select(F.posexplode("ranks")).groupBy("pos", "col").count()
    )
    max_shared_level, n_active = rank_counts.selectExpr(
        "max(pos) FILTER (WHERE count > 1)", "sum(count) FILTER (WHERE pos = 0)"
    ).first()
    initial_exprs = "0L AS interval", "0 AS lines", "0 AS chars", "true AS searching"
    state = distinct_suffixes.selectExpr(*SUFFIX_COLUMNS, *initial_exprs)
    for k, next_k in pairwise(
        []
        if max_shared_level is None
        else [0, *range(min(max_shared_level, max_level), -2, -1)]
    ):
        active = _with_lookahead(state.filter(_has_remaining_span(k)), levels[k])
        refined = _refine_intervals(_single_partition_if_small(active, n_active), 2**k)
        observation, previous_state = Observation(), state
        next_state = refined.unionByName(state.filter(~_has_remaining_span(k)))
        state = materialize(
            next_state.observe(
                observation, F.count_if(_has_remaining_span(next_k)).alias("moving")
            )
        )
        n_active = observation.get["moving"]
        release(previous_state)
    return state.filter("searching AND lines > 0").select(
        *POSITION_KEY, "lines", "chars"
    )


def _has_remaining_span(level: int) -> Column:
    return F.col("remaining") >= F.col("lines") + 2**level


def _single_partition_if_small(suffixes: DataFrame, count: int) -> DataFrame:
    return suffixes.repartition(1) if count <= FEW_SUFFIXES else suffixes


def _with_lookahead(suffixes: DataFrame, level: DataFrame) -> DataFrame:
    """Add the level's ``rank`` and ``more_chars`` for the span after each suffix's common prefix."""
    lookahead = level.selectExpr(*DOC_KEY, "n AS probe", "rank", "chars AS more_chars")
    probes = suffixes.withColumn("probe", F.col("n") + F.col("lines"))
    return probes.join(lookahead.hint("merge"), [*DOC_KEY, "probe"])


def _refine_intervals(suffixes: DataFrame, span: int) -> DataFrame:
    """Split each interval by the next ``span`` lines of its suffixes.

    A suffix moves into its subinterval if that contains an earlier suffix. The earliest suffix stays
    in the parent interval and leaves a marker row in the subinterval for later comparisons. An
    interval is identified by its depth and its leftmost slot.
    """
    key = ["interval", "lines", "rank"]
    salted = _with_salt(suffixes)
    partial_aggs = salted.groupBy(*key, "salt").agg(
        first_occurrence("n"),
        F.count("*").alias("members"),
        F.min("slot").alias("left"),
    )
    agg_exprs = {
        "first": F.min("first"),
        "members": F.sum("members"),
        "left": F.min("left"),
    }
    subintervals = partial_aggs.withColumns(
        {name: expr.over(Window.partitionBy(*key)) for name, expr in agg_exprs.items()}
    )
    transitions_expr = f"""stack(2,
        earliest, interval, lines, chars, searching,
        members > 1, left, lines + {span}, chars + more_chars, NOT earliest
    ) AS (taken, interval, lines, chars, searching)"""
    transitions = _join_groups(salted, subintervals, key).selectExpr(
        *SUFFIX_COLUMNS, transitions_expr
    )
    return transitions.filter("taken AND lines > 0").drop("taken")


def _with_sort_rank(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``slot``, a rank that orders the rows by ``key``, using a distributed sort.

    Distinct keys are numbered in sorted order, so a retried task assigns the same ranks. Rerunning
    the whole sort may assign different ones, so materialize the result before reusing it.
    """
    salted = _with_salt(rows)
    key_window = Window.partitionBy(*key)
    partial_aggs = salted.groupBy(*key, "salt").agg(first_occurrence("n")).orderBy(*key)
    numbered = partial_aggs.withColumn("slot", F.monotonically_increasing_id())
    slots = numbered.withColumns(
        {name: F.min(name).over(key_window) for name in ("slot", "first")}
    )
    return _join_groups(salted, slots, key)


def _with_salt(rows: DataFrame) -> DataFrame:
    """Add a ``salt`` for partial aggregation, so no single task receives every copy of a line."""
    return rows.withColumn(
        "salt", F.pmod(F.hash(*DOC_KEY), get_shuffle_partitions(rows.sparkSession))
    )


def _join_groups(salted: DataFrame, groups: DataFrame, key: Sequence[str]) -> DataFrame:
    """Join each row to its group's columns and flag the group's first occurrence as ``earliest``."""
    joined = salted.join(groups.hint("merge"), [*key, "salt"])
    return joined.withColumn(
        "earliest", F.col("first") == F.struct(*POSITION_KEY)
    ).drop("salt", "first")
