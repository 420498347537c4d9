"""Allow or block URLs with pattern rules, using only Spark SQL.

Patterns can match anywhere in a URL's concatenated host and path. Pattern syntax:

- a leading ``||`` anchors to the start of the host or one of its parent domains,
- a trailing ``|`` anchors to the end of the path,
- ``*`` matches any text,
- ``^`` matches a non-alphanumeric character, or the start or end of the string.

Each rule is indexed by one token that every matching URL must contain: its whole literal token that
occurs in the fewest URLs. A URL is checked only against the rules indexed by its own tokens.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.rows import join_index_entries, flag_matching_keys, text_or_empty
from halfstar.operators.joins import lookup
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import create_summary_df

RULE_SCHEMA = (
    "name STRING, pattern STRING, verdict STRING, priority INT, match_case BOOLEAN"
)

URL_PARTS = r"://([^/?#]*)([^?#]*)"
TOKEN = "[a-z0-9]+"

# A whole token needs separators on both sides, since a wildcard or unanchored end could extend it.
WHOLE_TOKEN = "(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"

# Added to every URL's tokens and used as the index key for rules with no whole token.
WILDCARD_TOKEN = ""

# Keywords that indicate gambling, pill-selling, adult and spam sites.
UNWANTED_WORDS = (
    "bets betting casino cialis escorts gambling jackpot pills poker porn spam viagra warez xxx"
).split()


class Rule(NamedTuple):
    """A URL pattern and its verdict. If several rules match a URL, the highest priority wins."""

    name: str
    pattern: str
    verdict: str
    priority: int = 0
    match_case: bool = False


def site_rule(verdict: str, host: str, path: str = "/") -> Rule:
    """Build a rule for a ``path`` prefix on a host and its subdomains. Longer rules take priority."""
    return Rule(
        host + path, f"||{host}{path}", verdict, len(host + path), match_case=True
    )


def word_rule(word: str) -> Rule:
    """Build a rule that blocks URLs containing ``word``, unless a site rule overrides it."""
    return Rule(word, f"^{word}^", "block")


def create_rules_df(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Create a DataFrame from a short rule list. Read long lists from files with the same schema."""
    return create_summary_df(spark, list(rules), RULE_SCHEMA)


def extract_host(url: Column) -> Column:
    """Extract the host between the first ``://`` and any ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return _ascii_lower(F.regexp_extract(url, URL_PARTS, 1))


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict)`` for each ``(page_id, url)`` row.

    ``rule`` is the name of the highest-priority matching rule. Ties prefer "block" over "allow",
    then the name that sorts last. If no rule matches, it is null and the verdict is ``default``. A
    null URL, or one without ``://``, has an empty host and path. Rules with a null pattern or verdict
    are skipped, duplicate rows get the same verdict, and other columns are ignored. URLs are never
    truncated, and empty input returns an empty DataFrame.
    """
    url = text_or_empty("url")
    url_parts = extract_host(url).alias("host"), F.regexp_extract(
        url, URL_PARTS, 2
    ).alias("path")
    parsed_urls = pages.select("page_id", *url_parts).withColumn(
        "address", F.concat("host", "path")
    )
    words = F.regexp_extract_all(_ascii_lower(F.col("address")), F.lit(TOKEN), 0)
    token = F.explode(F.array_append(F.array_distinct(words), WILDCARD_TOKEN)).alias(
        "token"
    )
    url_tokens = parsed_urls.select("address", token)

    candidates = join_index_entries(url_tokens, index_rules(rules, url_tokens), "token")
    matches = candidates.filter("address RLIKE regex")
    best_rule = F.max(F.struct("priority", "verdict", "name")).alias("best")
    classified = lookup(
        parsed_urls, materialize(matches.groupBy("address").agg(best_rule)), "address"
    )
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    return classified.select(
        "page_id", "host", "path", F.col("best.name").alias("rule"), verdict
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Materialize each rule with its ``regex`` and its rarest whole ``token`` in ``url_tokens``."""
    literals = F.regexp_extract_all(
        _ascii_lower(F.col("pattern")), F.lit(WHOLE_TOKEN), 0
    )
    rule = F.struct(
        "name", "verdict", "priority", _pattern_to_regex().alias("regex")
    ).alias("rule")
    valid_rules = rules.dropna(subset=["pattern", "verdict"])
    rule_tokens = valid_rules.select(
        rule, F.explode_outer(literals).alias("token")
    ).fillna(WILDCARD_TOKEN)
    matched_tokens = flag_matching_keys(
        url_tokens.select("token"), rule_tokens.select("token")
    ).filter("listed")
    rule_token_counts = lookup(
        rule_tokens, materialize(matched_tokens.groupBy("token").count()), "token"
    ).fillna(0)
    rarest_token = F.min_by("token", F.struct("count", "token")).alias("token")
    return materialize(
        rule_token_counts.groupBy("rule").agg(rarest_token).select("token", "rule.*")
    )


def _pattern_to_regex() -> Column:
    """Convert a rule's pattern to a regular expression."""
    pattern = F.col("pattern")
    body = F.regexp_replace(pattern, r"\A\|\||\|\z", "")
    body = F.regexp_replace(body, r"[\p{Punct}&&[^*^]]", r"\\$0")
    body = F.replace(body, F.lit("*"), F.lit(".*"))
    body = F.replace(body, F.lit("^"), F.lit(r"(?:\A|\P{Alnum}|\z)"))
    return F.concat(
        F.when(F.col("match_case"), "(?s)").otherwise("(?si)"),
        F.when(pattern.startswith("||"), r"\A(?:[^/]*\.)?").otherwise(""),
        body,
        F.when(pattern.endswith("|"), r"\z").otherwise(""),
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
