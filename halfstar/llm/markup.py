"""HTML parsing that splits a page into text blocks and classifies each by its markup."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from html import unescape
from typing import NamedTuple

from halfstar.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Page zones: explicit boilerplate, unmarked content, the main section, and an article.
FURNITURE, PLAIN, MAIN, ARTICLE = range(4)

# Inline tags don't end a block, void tags have no content, and boilerplate is never main content.
INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big button cite code data del dfn em font i img ins kbd label mark nobr q rp
    rt ruby s samp small span strike strong sub sup time tt u var wbr""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer label menu nav object select svg template
    video""".split()
)

# Also boilerplate, unless the element wraps the page's main content.
CONTAINER_TAGS = frozenset(["form", "header"])

# Elements that are implicitly closed by the next start tag of the same name.
IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option p td th tr".split())

# Words in a class, id or role that indicate boilerplate.
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sharing sidebar
    social sponsor sponsored subscribe toolbar widget""".split()
)
COMMENT_WORDS = frozenset("comment comments replies reply".split())

# Neutral words that only describe an element's position or shape.
LAYOUT_WORDS = frozenset(
    """area article articles bar block bottom box buttons container inline inner item left links
    list main page post posts primary right section site slot top unit wrap wrapper""".split()
)

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>|\Z)
      | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | [!?/][^>]*(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# Names such as "has-sidebar" or "content-sidebar-wrap" describe a layout, not the element itself.
_LAYOUT_NAME = re.compile(
    r"\A(?:has|with|no|tag|category)[-_]|\Acontent[-_].*wrap|layout"
)


class Block(NamedTuple):
    """A text block. Blocks in one ``family`` come from siblings with the same tag and class.

    ``doubted`` marks suspected boilerplate, based on an inconclusive name such as "related-work".
    """

    tag: str
    zone: int
    family: int
    doubted: bool
    text: str


class _Context(NamedTuple):
    """The markup around a text. The innermost ``article`` and ``box`` are element numbers, or 0.

    ``box`` is a container that is marked as boilerplate but may turn out to wrap the main content.
    """

    zone: int = PLAIN
    article: int = 0
    box: int = 0
    doubted: bool = False


class _Element(NamedTuple):
    tag: str
    setting: _Context
    number: int
    block_tag: str
    family: int


class _TextRun(NamedTuple):
    owner: _Element
    only_links: bool
    text: str


def parse_blocks(html: str) -> list[Block]:
    """Return the page's text blocks in order, with entities decoded and whitespace collapsed.

    Scripts, styles and comments are skipped. Unclosed and unmatched tags are tolerated. If there
    are several articles, one is selected as the main article and the rest are boilerplate. A
    link-only block is also boilerplate if it is ``doubted`` or outside the main article.
    """
    parser = _BlockParser()
    parts = _MARKUP.split(html)
    parser.read_text(parts[0])
    for closing, name, attributes, text in zip(*(parts[i::5] for i in range(2, 6))):
        if closing:
            parser.close(name.lower())
        elif name:
            parser.open(name.lower(), attributes)
        if text:
            parser.read_text(text)
    parser.end_block()
    main_container = _find_main_container(parser.runs)
    return [_build_block(run, main_container) for run in parser.runs]


def _find_main_container(runs: Sequence[_TextRun]) -> tuple[int, int]:
    """Return the ``(article, box)`` element numbers that contain the page's main content.

    Prefer an article with a title, then the first that doesn't start with a link, as teasers do.
    An untitled article inside a box, or a titled box itself, only qualifies if it has more text
    than the page has outside all articles and boxes.
    """
    runs_by_container: dict[tuple[int, int], list[_TextRun]] = defaultdict(list)
    for run in runs:
        if (context := run.owner.setting).zone != FURNITURE:
            runs_by_container[context.article, context.box].append(run)

    def count_body_chars(group: Sequence[_TextRun]) -> int:
        return sum(
            len(r.text) for r in group if not r.only_links and r.owner.block_tag != "h1"
        )

    outside_chars = count_body_chars(runs_by_container.pop((0, 0), []))
    scores = {}
    for (article, box), group in runs_by_container.items():
        has_title = any(run.owner.block_tag == "h1" for run in group)
        wraps_content = (
            article > box or has_title and not article
        ) and count_body_chars(group) > outside_chars
        if not box or article > box and has_title or wraps_content:
            scores[article, box] = (
                article > 0,
                has_title,
                not group[0].only_links,
                not box,
            )
    return max(scores, key=scores.get, default=(0, 0))


def _build_block(run: _TextRun, main_container: tuple[int, int]) -> Block:
    zone, *container, is_suspect = run.owner.setting
    in_other_container = any(container) and tuple(container) != main_container
    if in_other_container or run.only_links and (is_suspect or zone != ARTICLE):
        zone = FURNITURE
    return Block(run.owner.block_tag, zone, run.owner.family, is_suspect, run.text)


class _BlockParser:
    """Tracks the stack of open elements and accumulates the current text block."""

    def __init__(self) -> None:
        self.runs: list[_TextRun] = []
        self.stack = [_Element("", _Context(), 0, "body", 0)]
        self.depth: Counter[str] = Counter()
        self.families: dict[tuple, int] = {(): 0}
        self.opened = 0
        self.pieces: list[str] = []
        self.only_links = True
        self.owner = self.stack[0]

    def open(self, tag: str, attributes: str) -> None:
        if (
            tag in IMPLICITLY_CLOSED_TAGS
            and self.stack[-1].block_tag == tag
            or tag == "a"
        ):
            self.close(tag)
        if tag not in INLINE_TAGS:
            self.end_block()
        if (
            tag in VOID_TAGS
            or attributes.endswith("/")
            and tag not in IMPLICITLY_CLOSED_TAGS
        ):
            return
        self.opened += 1
        attrs = {
            name: value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attributes.lower())
        }
        parent = self.stack[-1]
        context = _derive_context(parent.setting, tag, attrs, self.opened)
        if tag in INLINE_TAGS:
            element = _Element(tag, context, *parent[2:])
        else:
            family_key = parent.number, tag, attrs.get("class")
            family = self.families.setdefault(family_key, len(self.families))
            element = _Element(tag, context, self.opened, tag, family)
        self.stack.append(element)
        self.depth[tag] += 1

    def close(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self.end_block()
        target_depth = self.depth[tag] - 1
        while self.depth[tag] > target_depth >= 0:
            self.depth[self.stack.pop().tag] -= 1

    def read_text(self, text: str) -> None:
        """Append text to the current block, dropping boilerplate if it is mixed with other text."""
        element = self.stack[-1]
        in_link = self.depth["a"] > 0
        if text.isspace():
            if self.pieces:
                self.pieces.append(text)
        elif not self.pieces or _boilerplate_rank(element) < _boilerplate_rank(
            self.owner
        ):
            self.owner, self.pieces, self.only_links = (
                element,
                [unescape(text)],
                in_link,
            )
        elif _boilerplate_rank(element) == _boilerplate_rank(self.owner):
            self.pieces.append(unescape(text))
            self.only_links &= in_link

    def end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            self.runs.append(_TextRun(self.owner, self.only_links, text))
        self.pieces = []


def _boilerplate_rank(element: _Element) -> tuple[bool, int]:
    zone, _, box, _ = element.setting
    return (True, 0) if zone == FURNITURE else (False, box)


def _derive_context(
    parent: _Context, tag: str, attrs: dict[str, str], element_number: int
) -> _Context:
    """Derive an element's context from its parent's context and its own tag and attributes."""
    if tag == "main" or attrs.get("role") == "main":
        return parent if parent.zone == ARTICLE else _Context(MAIN)
    if parent.zone == FURNITURE or tag in ("html", "body"):
        return parent
    markers, has_hint = (
        _find_boilerplate_hints(attrs, parent.zone == ARTICLE)
        if attrs
        else (set(), False)
    )
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    if is_hidden or tag in BOILERPLATE_TAGS or markers & COMMENT_WORDS:
        return parent._replace(zone=FURNITURE)
    if markers or tag in CONTAINER_TAGS and (tag, parent.zone) != ("header", ARTICLE):
        return parent._replace(box=element_number)
    if (
        tag == "article"
        or attrs.get("itemprop") == "articlebody"
        and parent.zone != ARTICLE
    ):
        return _Context(ARTICLE, element_number, parent.box)
    return parent._replace(doubted=True) if has_hint else parent


def _find_boilerplate_hints(
    attrs: dict[str, str], in_article: bool
) -> tuple[set[str], bool]:
    """Return the explicit boilerplate markers, and whether any name contains a boilerplate word.

    Markers come from class, id or role names made up only of boilerplate and layout words. Inside
    an article, ids are often generated from headings, so an id can only mark a comment section.
    """
    markers, has_hint = set(), False
    for attribute in ("class", "id", "role"):
        allowed_markers = (
            COMMENT_WORDS if in_article and attribute == "id" else BOILERPLATE_WORDS
        )
        for name in attrs.get(attribute, "").split():
            words = set(re.findall("[a-z]+", name)) - LAYOUT_WORDS
            if words & BOILERPLATE_WORDS and not _LAYOUT_NAME.search(name):
                has_hint = True
                markers |= words if words <= allowed_markers else set()
    return markers, has_hint
