import random

from halfstar.llm.queries import SITE_RULES
from halfstar.llm.urls import (
    Rule,
    index_rules,
    classify_urls,
    create_rules_df,
    word_rule,
)
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_rows, create_df, get_query_plan

PAGES_SCHEMA = "page_id LONG, url STRING"


def reference_verdict(url):
    host_and_path = (url or "").partition("://")[2].split("#")[0].split("?")[0]
    host, slash, path = host_and_path.partition("/")
    host, path = "".join(c.lower() if c.isascii() else c for c in host), slash + path
    matching_rules = [
        rule
        for rule in SITE_RULES
        for domain, _, prefix in [rule.name.partition("/")]
        if f".{host}".endswith(f".{domain}") and path.startswith(f"/{prefix}")
    ]
    longest_match = max(matching_rules, key=lambda rule: len(rule.name), default=None)
    return (
        host,
        path,
        longest_match and longest_match.name,
        longest_match.verdict if longest_match else "allow",
    )


def test_site_rules_match_brute_force(spark_without_broadcasts):
    spark = spark_without_broadcasts
    rng = random.Random(1)
    hosts = [
        "org",
        "ORG",
        "example.org",
        "a.Example.org",
        "notexample.org",
        "org.com",
        "xorg",
    ]
    hosts += ["É.com", ".com", "com:80"]
    paths = [
        "",
        *"/ /es/ /es /ES/ /en/1 /en/12/x /en/2 /fr/a /de/ /x/de/ /x.org/ //".split(),
    ]
    urls = [
        f"http://{h}{p}{rng.choice(['', '?/de/', '#/es/'])}"
        for h in hosts
        for p in paths
    ]
    urls += [
        None,
        "",
        "example.org/es/",
        "://",
        "a?b://x.org/\n",
        "h://x.com/de/" + "y/" * 50_000,
    ]
    rows = [*enumerate(urls), (None, urls[1]), (1, urls[1]), (1, urls[30])]
    pages_df = with_clashing_columns(create_df(spark, rows, PAGES_SCHEMA))
    classified_df = classify_urls(pages_df, create_rules_df(spark, SITE_RULES))
    assert_rows(
        classified_df, [(page_id, *reference_verdict(url)) for page_id, url in rows]
    )
    assert "Python" not in get_query_plan(classified_df)


def test_pattern_syntax_and_tie_breaking(spark):
    rules = [
        word_rule("poker"),
        Rule("banner", "/ads/*/banner", "block"),
        Rule("program", ".exe|", "block"),
        Rule("fragment", "trac", "block"),
        Rule("tie", "||fair.test/", "allow"),
        Rule("signs", "/a+b(c)$", "block"),
        Rule("broken", None, "block"),
    ]
    expected = {
        "http://play-poker.test/": "poker",
        "http://a.test/POKER": "poker",
        "http://pokerface.test/": None,
        "http://a.test/ads/1/2/banners": "banner",
        "http://a.test/ads/banner": None,
        "http://a.test/setup.exe?x": "program",
        "http://a.test/setup.exe/x": None,
        "http://a.test/retracing": "fragment",
        "http://fair.test/": "tie",
        "http://fair.test/poker": "poker",
        "http://a.test/a+b(c)$/": "signs",
    }
    classified_df = classify_urls(
        create_df(spark, enumerate(expected), PAGES_SCHEMA),
        create_rules_df(spark, rules),
    )
    assert_rows(classified_df.select("page_id", "rule"), enumerate(expected.values()))


def test_rules_are_indexed_by_rarest_complete_token(spark):
    counts = {"example": 9, "org": 5, "com": 2, "es": 1, "en": 7, "fr": 3}
    tokens_df = create_df(
        spark, [(t,) for t, n in counts.items() for _ in range(n)], "token STRING"
    )
    rules_df = create_rules_df(spark, [*SITE_RULES, Rule("open", "ad*ver", "block")])
    assert_rows(
        index_rules(rules_df, tokens_df).select("token", "name"),
        [
            ("org", "org/"),
            ("es", "example.org/es/"),
            ("org", "example.org/en/1"),
            ("com", "com/fr/"),
            ("de", "com/de/"),
            ("", "open"),
        ],
    )


def test_empty_pages_or_rules(spark):
    assert classify_urls(
        create_df(spark, [], PAGES_SCHEMA), create_rules_df(spark, SITE_RULES)
    ).isEmpty()
    classified_df = classify_urls(
        create_df(spark, [(1, "x://a/b")], PAGES_SCHEMA),
        create_rules_df(spark, []),
        "block",
    )
    assert_rows(classified_df, [(1, "a", "/b", None, "block")])
