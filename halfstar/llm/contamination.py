"""Benchmark contamination detection in pure Spark SQL, including items with substituted values.

Texts are tokenized both as lowercase words and as templates, and windows (n-grams) of each form are
joined on their hash. A document is contaminated by an item if a window matches verbatim, or if
template windows match and their slots are filled consistently, meaning that the item's values map
one-to-one to the document's. Very short items are compared in a third form, as whole sentences.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.rows import (
    DOC_KEY,
    join_index_entries,
    pack_with_doc_key,
    select_keyed_texts,
    flag_matching_keys,
    text_or_empty,
)
from halfstar.llm.templates import (
    PRONOUN,
    is_slot,
    tokenize_words,
    split_sentences,
    build_template,
    tokenize_phrases,
)
from halfstar.operators.joins import lookup
from halfstar.operators.partitioning import ensure_parallelism
from halfstar.sources.scratch import freeing_shuffles, materialize, release

WINDOW_WORDS = 13

# Shorter items would produce false positives inside unrelated sentences.
MIN_ITEM_WORDS = 8

# A template window that is mostly slots needs this many distinct literal words to distinguish its
# item from an arbitrary list of values.
MIN_DISTINCTIVE_WORDS = 4

# Below 1 to tolerate two of an item's many values being equal by coincidence.
MIN_CONSISTENCY = 0.8

# The role assigned to pronouns. They aren't compared, as "her" may map to both "him" and "his".
UNCONSTRAINED_ROLE = 0

# The tokenization forms used for matching, and a mapping from the forms in use to window widths.
WORDS, TEMPLATE, SENTENCES = range(3)
WindowWidths = Mapping[int, Iterable[int]]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_item_words: int = MIN_ITEM_WORDS,
    min_consistency: float = MIN_CONSISTENCY,
) -> DataFrame:
    """Return ``(doc_id, contaminated, verbatim, n_windows, item_id)`` per ``(doc_id, text)`` row.

    ``benchmark`` has columns ``(item_id, text)``. ``n_windows`` is the larger of the verbatim and
    template window match counts. ``verbatim`` is true if any window matches unchanged, and
    ``item_id`` is the lowest matching item id. Items shorter than a window must match in full.
    Items with fewer than ``min_item_words`` words must match verbatim, as whole sentences or lines.

    Texts are never truncated. Null or empty documents are uncontaminated, and null or empty items
    match nothing. Ids may be null or duplicated, duplicate rows get the same result, and other
    columns are ignored. An empty benchmark flags no rows, and empty ``docs`` gives an empty result.
    """
    contaminated = _find_contaminated_docs(
        docs, benchmark, window_words, min_item_words, min_consistency
    )
    return lookup(
        pack_with_doc_key(docs).select(*DOC_KEY, "row.doc_id"), contaminated, *DOC_KEY
    ).selectExpr(
        "doc_id",
        "n_windows IS NOT NULL AS contaminated",
        "coalesce(verbatim, false) AS verbatim",
        "coalesce(n_windows, 0) AS n_windows",
        "item_id",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_item_words: int = MIN_ITEM_WORDS,
    min_consistency: float = MIN_CONSISTENCY,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags, preserving all columns."""
    contaminated = _find_contaminated_docs(
        docs, benchmark, window_words, min_item_words, min_consistency
    )
    return (
        flag_matching_keys(pack_with_doc_key(docs), contaminated.select(*DOC_KEY))
        .filter("NOT listed")
        .select("row.*")
    )


def _find_contaminated_docs(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int,
    min_words: int,
    min_consistency: float,
) -> DataFrame:
    """Materialize ``(doc, digest, verbatim, n_windows, item_id)`` per contaminated document."""
    with freeing_shuffles(docs.sparkSession):
        item_windows = _build_item_windows(benchmark, width, min_words)
        widths_by_form = item_windows.groupBy("form").agg(
            F.collect_set(F.size("tokens"))
        )
        widths = dict(widths_by_form.collect()) or {WORDS: [width]}
        doc_windows = _match_document_windows(
            _prefilter_candidates(docs, item_windows, widths), item_windows, widths
        )
        matches = join_index_entries(doc_windows, item_windows.drop("tokens"), "hash")
        is_template = F.col("form") == TEMPLATE
        n_windows = F.col("n_windows")
        max_windows = F.greatest(
            *(
                F.sum(F.when(condition, n_windows))
                for condition in (is_template, ~is_template)
            )
        )
        contaminated = (
            _align_matches(matches)
            .filter(F.col("complete") & (F.col("consistency") >= min_consistency))
            .groupBy(*DOC_KEY)
            .agg(F.bool_or(~is_template), max_windows, F.min("item_id"))
        )
        result = materialize(
            contaminated.toDF(*DOC_KEY, "verbatim", "n_windows", "item_id")
        )
    release(item_windows, doc_windows)
    return result


def _build_item_windows(benchmark: DataFrame, width: int, min_words: int) -> DataFrame:
    """Materialize the distinct benchmark windows, each attributed to the first item containing it.

    A slot's role is the position of its value's first occurrence in the item, negated if the slot
    is the item's first or last token. Items that differ only in their values therefore share their
    template windows.

    A template window with too few literal words would match unrelated lists of values. An item with
    only such windows must therefore match on its full template, so ``needed`` requires all of them.
    An item consisting only of values has no literals to match once those values are substituted.
    """

    def assign_role(token: Column, index: Column) -> Column:
        first_position = F.array_position("values", F.col("values")[index])
        signed_position = F.when(
            index.between(1, F.size("tokens") - 2), first_position
        ).otherwise(-first_position)
        return F.when(is_slot(token), signed_position).when(
            token == PRONOUN, UNCONSTRAINED_ROLE
        )

    def get_literals(window: Column) -> Column:
        return F.filter(window["tokens"], lambda _, i: window["roles"][i].isNull())

    def is_distinctive(window: Column) -> Column:
        is_mostly_literal = 2 * F.size(F.array_compact(window["roles"])) < F.size(
            window["tokens"]
        )
        return is_mostly_literal | (
            F.size(F.array_distinct(get_literals(window))) >= MIN_DISTINCTIVE_WORDS
        )

    text = text_or_empty()
    items = benchmark.select(
        "item_id",
        F.xxhash64(text).alias("item"),
        (F.size(tokenize_words(text)) < min_words).alias("short"),
        text.alias("text"),
    )
    meets_min_length = ~F.col("short") & (F.size("tokens") >= min_words)
    windows = _hash_windows(
        F.least(F.size("tokens"), F.lit(width)), 1, "tokens", "roles"
    )
    needs_full_match = F.col("template").isNotNull()
    windows_with_literals = F.filter(
        "windows", lambda window: F.size(get_literals(window)) > 0
    )
    group_keys = "form", "hash", "tokens", "roles", "needed"
    return materialize(
        _tokenize_forms(items, (WORDS, TEMPLATE, SENTENCES))
        .filter(
            F.when(F.col("form") == SENTENCES, F.col("short")).otherwise(
                meets_min_length
            )
        )
        .withColumn("roles", F.transform("tokens", assign_role))
        .withColumn("windows", windows)
        .withColumn(
            "template",
            F.when(~F.exists("windows", is_distinctive), F.xxhash64("tokens", "roles")),
        )
        .withColumn(
            "windows",
            F.when(needs_full_match, windows_with_literals).otherwise(
                F.filter("windows", is_distinctive)
            ),
        )
        .withColumn("needed", F.when(needs_full_match, F.size("windows")).otherwise(1))
        .select("item_id", "item", "form", "template", "needed", F.inline("windows"))
        .groupBy(*group_keys, "template", F.when(needs_full_match, F.col("start")))
        .agg(
            F.min(F.struct("item_id", "item", F.col("start").alias("place"))).alias(
                "first"
            )
        )
        .select(*group_keys, "first.*")
    )


def _prefilter_candidates(
    docs: DataFrame, item_windows: DataFrame, widths: WindowWidths
) -> DataFrame:
    """Return texts that may contain a benchmark window, at a fraction of the cost of full matching.

    When a text is split into non-overlapping chunks of half the window width, every window contains
    at least one complete chunk.
    """
    half_widths = {
        form: {(width + 1) // 2 for width in form_widths}
        for form, form_widths in widths.items()
    }
    tokenized = _tokenize_forms(select_keyed_texts(ensure_parallelism(docs)), widths)
    doc_chunks = tokenized.select(
        *DOC_KEY, _explode_windows(half_widths, overlapping=False)
    ).drop("start")
    item_chunks = item_windows.select(_explode_windows(half_widths)).select("hash")
    candidate_keys = (
        flag_matching_keys(doc_chunks, item_chunks).filter("listed").select(*DOC_KEY)
    )
    return (
        flag_matching_keys(select_keyed_texts(docs), candidate_keys)
        .filter("listed")
        .drop("listed")
    )


def _match_document_windows(
    texts: DataFrame, item_windows: DataFrame, widths: WindowWidths
) -> DataFrame:
    """Materialize ``(doc, digest, start, hash, values)`` for windows matching a benchmark hash."""
    windows = _tokenize_forms(texts, widths).select(
        *DOC_KEY, _explode_windows(widths, "values")
    )
    return materialize(
        flag_matching_keys(windows, item_windows.select("hash"))
        .filter("listed")
        .drop("listed")
    )


def _align_matches(matches: DataFrame) -> DataFrame:
    """Group window matches by document, item, form and offset, and score their slot consistency.

    ``consistency`` is 1 if the item's roles map one-to-one to the document's values, and decreases
    with each conflicting pair. Multi-word values at either end of the item are skipped, because
    they may include an adjacent word. An alignment is ``complete`` if it has at least as many
    windows as its item requires.
    """

    def build_slot_pair(role: Column, value: Column) -> Column:
        is_comparable = (role > UNCONSTRAINED_ROLE) | (
            role < UNCONSTRAINED_ROLE
        ) & ~value.contains(" ")
        return F.when(
            is_comparable, F.struct(F.abs(role).alias("role"), value.alias("value"))
        )

    slot_pairs = F.array_compact(F.zip_with("roles", "values", build_slot_pair))
    aligned = matches.groupBy(
        *DOC_KEY, "item_id", "item", "form", F.col("start") - F.col("place")
    ).agg(
        F.size(F.collect_set("start")).alias("n_windows"),
        (F.size(F.collect_set("start")) >= F.min("needed")).alias("complete"),
        F.array_distinct(F.flatten(F.collect_set(slot_pairs))).alias("pairs"),
    )
    distinct_counts = [
        F.size(F.array_distinct(f"pairs.{field}")) for field in ("role", "value")
    ]
    consistency = F.try_divide(F.least(*distinct_counts), F.size("pairs"))
    return aligned.withColumn("consistency", F.coalesce(consistency, F.lit(1.0)))


def _tokenize_forms(texts: DataFrame, forms: Iterable[int]) -> DataFrame:
    """Replace ``text`` with one ``tokens`` row per ``form``. Template rows also have ``values``."""
    passthrough_columns = [name for name in texts.columns if name != "text"]
    text = F.col("text")
    tokens_by_form = {
        WORDS: tokenize_words(text),
        TEMPLATE: build_template(F.col("written"), F.col("values")),
        SENTENCES: split_sentences(text),
    }
    form_structs = (
        F.struct(F.lit(form).alias("form"), tokens_by_form[form].alias("tokens"))
        for form in forms
    )
    typed_values = F.zip_with(
        "tokens", "values", lambda token, value: F.concat(token, value)
    )
    return (
        texts.withColumn("written", tokenize_phrases(text))
        .withColumn("values", F.transform("written", lambda phrase: F.lower(phrase)))
        .select(*passthrough_columns, "values", F.inline(F.array(*form_structs)))
        .withColumn("values", F.when(F.col("form") == TEMPLATE, typed_values))
    )


def _explode_windows(
    widths: WindowWidths, *slice_columns: str, overlapping: bool = True
) -> Column:
    """Explode :func:`_hash_windows` into one row per window, for each width of the row's form."""
    windows = F.lit(None)
    for form, form_widths in widths.items():
        window_arrays = (
            _hash_windows(F.lit(width), 1 if overlapping else width, *slice_columns)
            for width in form_widths
        )
        windows = F.when(F.col("form") == form, F.concat(*window_arrays)).otherwise(
            windows
        )
    return F.inline(windows)


def _hash_windows(width: Column, stride: int, *slice_columns: str) -> Column:
    """Return ``(start, hash, *slice_columns)`` for every ``stride``-th window of ``tokens``."""

    def build_window(start: Column) -> Column:
        digest = F.xxhash64("form", F.slice("tokens", start, width))
        slices = (F.slice(name, start, width).alias(name) for name in slice_columns)
        return F.struct(start.alias("start"), digest.alias("hash"), *slices)

    last_start = F.size("tokens") - width + 1
    starts = F.when(
        last_start >= 1, F.sequence(F.lit(1), last_start, F.lit(stride))
    ).otherwise(F.array())
    return F.transform(starts, build_window)
