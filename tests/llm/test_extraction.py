"""Tests for main text extraction. All pages, ads and reader comments are synthetic."""

import random
from collections import Counter

import pytest

from halfstar.llm import extraction
from halfstar.llm.boilerplate import (
    UNIQUE,
    TokenStreams,
    remove_boilerplate,
    token_stream,
)
from halfstar.llm.extraction import RepetitionThresholds, extract_main_text
from halfstar.llm.markup import parse_blocks
from halfstar.llm.tallies import read_counts
from tests.llm.corpus import random_text, with_clashing_columns
from tests.support import assert_rows, create_df, get_query_plan

PAGES_SCHEMA = "page_id LONG, url STRING, html STRING"


def make_non_semantic_pages(rng, count):
    """Yield ``(page, expected text)`` for div-based pages where only repetition marks boilerplate."""
    tagline = random_text(rng, 9)
    footer = random_text(rng, 30)
    ads = [random_text(rng, 12) for _ in range(3)]
    for i in range(count):
        article = [
            random_text(rng, 4),
            random_text(rng, 30),
            "Yes.",
            random_text(rng, 20),
        ]
        if i % 4 == 0:
            article.append("A saying that many articles like to quote in full.")
        body = f"<h1>{article[0]}</h1>" + "".join(f"<p>{text}" for text in article[1:])
        blocks = [tagline, body, ads[i % 3], f"{footer} made at {i}"]
        html = "".join(f"<div>{block}</div>" for block in blocks)
        yield (i, f"https://Plain.test/{i}", html), "\n".join(article)


@pytest.mark.parametrize("shard_bytes", [2**21, 4_000])
def test_removes_repeated_boilerplate_regardless_of_shard_count(spark, shard_bytes):
    pages, texts = zip(*make_non_semantic_pages(random.Random(1), 120))
    other_host_page = (999, "https://other.test/", pages[1][2])
    result = extract_main_text(
        create_df(spark, [*pages, other_host_page], PAGES_SCHEMA),
        shard_bytes=shard_bytes,
    )
    *same_host_texts, other_host_text = (row.text for row in sorted(result.collect()))
    assert same_host_texts == list(texts)
    assert other_host_text.count("\n") == texts[1].count("\n") + 3
    assert get_query_plan(result).count("ReusedExchange [host") >= 2


def test_keeps_duplicated_articles_and_removes_site_wide_notice(
    spark_without_broadcasts,
):
    rng = random.Random(2)
    notice = random_text(rng, 10)
    duplicate = random_text(rng, 50)
    long_text = random_text(rng, 60_000)
    articles = [duplicate] * 5 + [random_text(rng, 50) for _ in range(6)] + [long_text]
    rows = [
        (
            i,
            "http://news.test/",
            f"<article><p>{article}</p><div>{notice}</article>",
            article,
        )
        for i, article in enumerate(articles)
    ]
    rows += [
        (
            20,
            "http://mirror.test/",
            f"<h1>Title</h1><p>{duplicate}",
            f"Title\n{duplicate}",
        )
    ] * 10
    rows += [
        (None, None, None, ""),
        (None, "nowhere", "bare text", "bare text"),
        (21, "", "", ""),
    ]
    pages = create_df(spark_without_broadcasts, [row[:3] for row in rows], PAGES_SCHEMA)
    expected = [(page_id, url, text) for page_id, url, _, text in rows]
    assert_rows(extract_main_text(with_clashing_columns(pages)), expected)


@pytest.mark.parametrize("n_pages", [200, 1_600])
def test_candidates_per_shard_stay_bounded_as_host_grows(spark, monkeypatch, n_pages):
    rng = random.Random(4)
    original_candidates = extraction._candidates
    captured = []

    def capture_candidates(*args):
        captured.append(original_candidates(*args))
        return captured[-1]

    monkeypatch.setattr(extraction, "_candidates", capture_candidates)
    # Each page repeats its own unique phrase. One ad is on 10% of the pages, the other on fewer.
    common_ad = random_text(rng, 8)
    rare_ad = random_text(rng, 8)
    rows = []
    for i in range(n_pages):
        article = " ".join([random_text(rng, 10)] * 2)
        ad = {0: common_ad, 1: rare_ad if i > 1 else ""}.get(i % 10, "")
        rows.append(
            (i, "http://large.test/", f"<p>{article}</p><div>{ad}</div>", article)
        )
    result = extract_main_text(
        create_df(spark, [row[:3] for row in rows], PAGES_SCHEMA), shard_bytes=1
    )
    assert_rows(result, [(page_id, url, text) for page_id, url, _, text in rows])
    # Four n-grams per ad are frequent across the host, as is the empty one. Beyond those,
    # a shard receives only its own candidates.
    prefixes, totals = read_counts(captured[0].toArrow())
    assert len(set(prefixes[totals >= n_pages // 10 - 1])) == 2 * 4 + 1
    assert len(prefixes) < 3 * n_pages


@pytest.mark.parametrize("shard_bytes", [2**21, 2_000])
def test_removes_block_shared_by_two_pages_of_large_host(spark, shard_bytes):
    rng = random.Random(5)
    articles = [random_text(rng, 30) for _ in range(200)]
    ads = [random_text(rng, 9) for _ in range(100)]
    notices = [random_text(rng, 60) for _ in range(20)]
    blocks = [
        (article, ads[i % 100], notices[i % 20]) for i, article in enumerate(articles)
    ]
    html = "<p>{}</p><div>{}</div><section>{}</section>"
    rows = [
        (i, "http://large.test/", html.format(*texts)) for i, texts in enumerate(blocks)
    ]
    result = extract_main_text(
        create_df(spark, rows, PAGES_SCHEMA), shard_bytes=shard_bytes
    )
    assert_rows(result.select("page_id", "text"), list(enumerate(articles)))


@pytest.mark.parametrize("shard_bytes", [2**21, 2_000])
def test_preserves_articles_that_are_duplicated_or_listed_on_index_page(
    spark, shard_bytes
):
    rng = random.Random(6)
    html = (
        "<h1>{}</h1><p>{}</p><ul><li>{}</ul><div>{}</div>"
        + f"<section>{random_text(rng, 12)}"
    )
    blocks = [[random_text(rng, n) for n in (8, 60, 12, 7)] for _ in range(40)]
    blocks += [blocks[0]] * 200 + [[*blocks[1][:3], random_text(rng, 7)]]
    rows = [
        (i, "http://copies.test/", html.format(*texts))
        for i, texts in enumerate(blocks)
    ]
    index_html = "".join(f"<li><a href=/>{title}</a>" for title, *_ in blocks[:40])
    pages = create_df(
        spark, [*rows, (None, "http://copies.test/", index_html)], PAGES_SCHEMA
    )
    result = extract_main_text(pages, shard_bytes=shard_bytes)
    assert_rows(
        result.select("page_id", "text"),
        [*enumerate(map("\n".join, blocks)), (None, "")],
    )


def test_extraction_is_consistent_across_host_sizes(spark):
    rng = random.Random(7)
    recipe_step = "Heat the oven and grease a baking tin well."
    html = '<article><p>{}<p>{}</p><div>{}</div><p class="newsletter-plea">{}</article>'
    notices = [random_text(rng, 9) for _ in range(2)]
    rows = []
    for n_pages in (2, 7, 8, 60):
        for article in (random_text(rng, 40) for _ in range(n_pages)):
            page = html.format(article, recipe_step, *notices)
            rows.append(
                (
                    len(rows),
                    f"http://{n_pages}.test/",
                    page,
                    f"{article}\n{recipe_step}",
                )
            )
    result = extract_main_text(
        create_df(spark, [row[:3] for row in rows], PAGES_SCHEMA)
    )
    assert_rows(result, [(page_id, url, text) for page_id, url, _, text in rows])


def test_removes_unique_ad_with_same_markup_as_repeated_blocks(spark):
    rng = random.Random(8)
    html = (
        "<div>{}</div><section><h1>{}</h1><p>{}</section>"
        + f"<div>{random_text(rng, 9)}</div>"
    )
    blocks = [[random_text(rng, n) for n in (30, 3, 8)] for _ in range(5)]
    rows = [
        (i, "http://boxes.test/", html.format(*texts)) for i, texts in enumerate(blocks)
    ]
    result = extract_main_text(create_df(spark, rows, PAGES_SCHEMA)).select(
        "page_id", "text"
    )
    assert_rows(result, [(i, "\n".join(texts[1:])) for i, texts in enumerate(blocks)])


def reference_texts(pages):
    """Yield each page's main text, scoring tokens by 6-gram frequency over a host's distinct pages."""
    parsed = [parse_blocks(page) for page in pages]
    streams = [tuple(token_stream(blocks).split()) for blocks in parsed]
    ngrams = {
        stream: [stream[i : i + 6] for i in range(len(stream) - 5)]
        for stream in streams
    }
    doc_freq = Counter(
        ngram for page_ngrams in ngrams.values() for ngram in set(page_ngrams)
    )
    for blocks, stream in zip(parsed, streams):
        ngram_freqs = [doc_freq[ngram] for ngram in ngrams[stream]]
        token_freqs, counts = [
            max(ngram_freqs[max(i - 5, 0) : i + 1]) for i in range(len(stream))
        ], []
        for size in (len(block.text.split()) + 1 for block in blocks):
            freqs, token_freqs = token_freqs[:size], token_freqs[size:]
            counts.append(
                max(
                    n for n in freqs if 3 * sum(freq >= n for freq in freqs) >= 2 * size
                )
            )
        levels = [int(RepetitionThresholds().spread(n, len(ngrams))) for n in counts]
        yield remove_boilerplate(blocks, levels, counts)


def test_sharded_extraction_matches_per_host_reference(spark):
    rng, rows = random.Random(9), []
    phrases = [random_text(rng, rng.randint(3, 14)) for _ in range(90)]

    def make_page():
        tags = rng.choices(["p", "div", "section", "li"], k=6)
        texts = (
            f"{rng.choice(phrases)} {random_text(rng, rng.randrange(8))}" for _ in tags
        )
        return "".join(f"<{tag}>{text}</{tag}>" for tag, text in zip(tags, texts))

    for host, n_pages in [("large", 70), ("small", 9)]:
        pages = [make_page() for _ in range(n_pages)]
        pages += pages[:3]
        rows += [
            (None, f"http://{host}.test/", *pair)
            for pair in zip(pages, reference_texts(pages))
        ]
    assert len({text.count("\n") for *_, text in rows}) > 3
    result = extract_main_text(
        create_df(spark, [row[:3] for row in rows], PAGES_SCHEMA), shard_bytes=3_000
    )
    assert_rows(result, [(page_id, url, text) for page_id, url, _, text in rows])


def test_no_pages(spark):
    assert extract_main_text(create_df(spark, [], PAGES_SCHEMA)).isEmpty()


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p>a &amp;lt; b&nbsp;\n c &#x1F600;</p><p> </p><p>1 < 2",
            "a &lt; b c 😀\n1 < 2",
        ),
        (
            '<title>t</title><script>a="</p>"</SCRIPT><style>p{}</style><!-- <p>x -->y',
            "y",
        ),
        (
            '<P title="a>b"><b>un<i>clo</i>sed<br><p>next</b></u> one',
            "unclosed\nnext one",
        ),
        (
            "<header>h</header><nav>n</nav><p>a</p><aside>s</aside><form>f</form><footer>f",
            "a",
        ),
        (
            '<div class="top-ad">x</div><div id=cookie-notice>x</div><p class="read">a',
            "a",
        ),
        (
            "<article><header><h1>T</h1></header>a<ol id=comments><article>c</ol>b",
            "T\na\nb",
        ),
        ("<h1>T</h1><div>stray</div><article>a</article>", "T\na"),
        ('<body class="sidebar"><form><main><p>a</main></form>', "a"),
        (
            '<li><a href=/>Home</a></li><p>see <a href="/">this</a><button>x</button>.',
            "see this.",
        ),
        ("<p hidden>x</p><table><tr><td>a<td>b</table><p>cut <a href='", "a\nb\ncut"),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
        ('<div class="page sidebar-left"><article><p>a</article><p>s</div>', "a"),
        ('<article class="post comments-open"><p>a</article>', "a"),
        ("<form><article>a</article></form>", "a"),
        ("<form><h1>T</h1><p>a</p><nav>n</nav></form>", "T\na"),
        ('<article><h2 id="social-history">h</h2><section id="related-work">a', "h\na"),
        ('<article><h2 id="cookies">h</h2><p>a</p><div class="ad">x</div>', "h\na"),
        ('<article>a<p class="related-reading"><a href=/>x</a></article>', "a"),
        ("<article>a</article><article>a much longer reply</article>", "a"),
        ("<article>a<article>reply</article></article>", "a"),
        ("<article><a href=/>teaser</a><p>t</article><article>a</article>", "a"),
        (
            '<div class="sidebar"><article>t</article></div><p>a longer text',
            "a longer text",
        ),
        (
            '<p>a</p><ol class="comment-list"><article><h1>c</h1>a longer reply</ol>',
            "a",
        ),
        ('<div class="ad">x</div><article></article>', ""),
    ],
    ids=range(24),
)
def test_extracts_text_from_markup(html, text):
    blocks = parse_blocks(html)
    assert remove_boilerplate(blocks, [UNIQUE] * len(blocks)) == text


def test_suffix_array_contains_exactly_the_repeated_ngrams_in_order():
    rng = random.Random(3)
    pages = [
        " ".join(rng.choices("abc", k=rng.randint(1, 60))).encode() + b"\n"
        for _ in range(20)
    ]
    streams = TokenStreams.concatenate(pages)
    ngrams = {
        pos: streams.tokens[pos : pos + 6].tolist()
        for pos in range(len(streams.tokens) - 5)
        if streams.page[pos] == streams.page[pos + 5]
    }
    repeated = [
        ngram for ngram in ngrams.values() if list(ngrams.values()).count(ngram) > 1
    ]
    assert [ngrams[pos] for pos in streams.suffix_array(6)[0]] == sorted(repeated)
