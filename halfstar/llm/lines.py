"""Deduplication of repeated runs of lines in pure Spark SQL, keeping the first occurrence."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.rows import (
    DOC_KEY,
    first_occurrence,
    pack_with_doc_key,
    select_keyed_texts,
    text_or_empty,
)
from halfstar.llm.suffixes import (
    LINE_KEY,
    POSITION_KEY,
    MinRunSize,
    find_longest_previous_matches,
)
from halfstar.operators.joins import lookup
from halfstar.sources.scratch import freeing_shuffles, materialize, release

MIN_LINES = 1

# Shorter runs such as "Yes." or "}" may repeat by chance, so one earlier occurrence isn't enough.
MIN_CHARS = 20

# A shorter line is boilerplate if its observed-to-expected frequency ratio is at least this high.
MIN_FREQUENCY_LIFT = 10

TRIM_CHARS = " \t\r"


def deduplicate_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Remove duplicate lines and return ``(doc_id, text, n_lines, n_removed)`` per input row.

    ``docs`` is ``(doc_id, text)``. A line is removed if it belongs to a run of at least
    ``min_lines`` lines and ``min_chars`` characters that also starts earlier, in the same document
    or in one with a lower id. Lines are split on line feeds, and surrounding whitespace is ignored
    when comparing and measuring them. Runs have no maximum length, never span documents, and are
    matched against the original input. If ``min_lines`` allows single-line runs, duplicates of a
    shorter line are also removed when it is far more frequent than expected by chance.

    Null and empty texts pass through unchanged and have no lines. Null ids sort last, and texts
    that share an id are ordered by hash. Duplicate rows count as one document and get the same
    result. Other columns are ignored, and empty input produces empty output.
    """
    return _remove_duplicate_ranges(docs, min_lines, min_chars).select(
        "row.doc_id", "text", "n_lines", "n_removed"
    )


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Remove duplicate lines as in :func:`deduplicate_lines`, preserving all input columns.

    A row is dropped if removing lines leaves its text blank.
    """
    retained = _remove_duplicate_ranges(docs, min_lines, min_chars).filter(
        r"n_removed = 0 OR text RLIKE r'\S'"
    )
    return retained.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def explode_numbered_lines(docs: DataFrame) -> DataFrame:
    """Materialize ``(doc, digest, n, line_id, line_check, chars)`` for each line of each row."""

    def trim(line: Column) -> Column:
        # Trim only when needed: btrim with a character set decodes the line, and few lines need it.
        checks = [
            predicate(char)
            for predicate in (line.startswith, line.endswith)
            for char in TRIM_CHARS
        ]
        return F.when(reduce(or_, checks), F.btrim(line, F.lit(TRIM_CHARS))).otherwise(
            line
        )

    def hash_line(line: Column) -> Column:
        hashes = (
            F.xxhash64(F.lit(seed), line).alias(name)
            for seed, name in enumerate(LINE_KEY)
        )
        return F.struct(*hashes, F.length(line).alias("chars"))

    hashed_lines = F.transform(F.transform(F.split("text", "\n"), trim), hash_line)
    texts = select_keyed_texts(docs).filter("text != ''")
    lines = texts.select(*DOC_KEY, F.posexplode(hashed_lines).alias("n", "line"))
    return materialize(lines.select(*DOC_KEY, "n", "line.*"))


def _find_frequent_short_lines(lines: DataFrame, min_chars: int) -> DataFrame:
    """Materialize ``(doc, digest, n, lines, chars)`` for duplicates of very frequent short lines.

    First occurrences are excluded. Prose has about one bit of entropy per character, so a line of
    ``c`` characters is expected once per ``2 ** c`` lines of that length, with a minimum expected
    count of one. Blank lines and "}" never reach the threshold.
    """
    short_lines = lines.filter(F.col("chars") < min_chars)
    grouped = short_lines.distinct().groupBy(*LINE_KEY, "chars")
    counts = materialize(
        grouped.agg(F.count("*").alias("copies"), first_occurrence("n"))
    )
    totals_by_length = counts.groupBy("chars").agg(F.sum("copies").alias("as_long"))
    expected_count = F.greatest(F.col("as_long") / F.pow(2.0, "chars"), F.lit(1.0))
    frequent = materialize(
        counts.join(F.broadcast(totals_by_length), "chars")
        .filter(F.col("copies") >= MIN_FREQUENCY_LIFT * expected_count)
        .select(*LINE_KEY, "first")
    )
    duplicates = lookup(short_lines, frequent, *LINE_KEY).filter(
        F.col("first") != F.struct(*POSITION_KEY)
    )
    result = materialize(duplicates.selectExpr(*POSITION_KEY, "1 AS lines", "chars"))
    release(counts, frequent)
    return result


def _find_duplicate_ranges(
    docs: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Materialize each document's maximal duplicate runs as disjoint ranges of line numbers."""
    lines = explode_numbered_lines(docs)
    matches = find_longest_previous_matches(
        lines, enough=MinRunSize(min_lines, min_chars)
    )
    runs = matches.filter(f"lines >= {min_lines:d} AND chars >= {min_chars:d}")
    if min_lines <= 1:
        runs = runs.unionByName(_find_frequent_short_lines(lines, min_chars))
    release(lines)
    preceding_window = (
        Window.partitionBy(*DOC_KEY)
        .orderBy("n")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    stop = F.col("n") + F.col("lines")
    start = F.greatest("n", F.max(stop).over(preceding_window))
    ranges = runs.select(*DOC_KEY, start.alias("start"), stop.alias("stop")).filter(
        "start < stop"
    )
    range_list = F.collect_list(F.struct("start", "stop")).alias("ranges")
    return materialize(ranges.groupBy(*DOC_KEY).agg(range_list))


def _remove_duplicate_ranges(
    docs: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    with freeing_shuffles(docs.sparkSession):
        ranges = _find_duplicate_ranges(docs, min_lines, min_chars)
    text = text_or_empty("row.text")
    lines = F.when(text != "", F.split(text, "\n")).otherwise(F.array())
    deleted_indices = F.flatten(
        F.transform("ranges", lambda r: F.sequence(r["start"], r["stop"] - 1))
    )
    # A generator evaluates these columns once; a projection may be inlined and rerun for each line.
    split_cols = F.inline(
        F.array(F.struct(lines.alias("lines"), deleted_indices.alias("deleted")))
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "deleted"
    )
    deduplicated_text = F.array_join(
        F.transform(retained_indices, lambda n: F.col("lines")[n]), "\n"
    )
    result_struct = F.struct(
        F.coalesce(deduplicated_text, F.col("row.text")).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.array_size("deleted"), F.lit(0)).cast("long").alias("n_removed"),
    )
    docs_with_ranges = lookup(pack_with_doc_key(docs), ranges, *DOC_KEY)
    return docs_with_ranges.select("row", split_cols).select(
        "row", F.inline(F.array(result_struct))
    )
