"""Parse HTML into lines of plain text.

Real pages are often minified, so lines are derived from the markup rather than from newlines in the
source: each text block becomes one line. A line references its element, which determines its
container and weight. The weight is lower where the markup suggests boilerplate, such as menus or ads.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import partial

# Matches a comment, a declaration, an element whose content is not page text, or a tag. Each may run
# to the end of the page and nothing backtracks, so malformed markup is also parsed in linear time.
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*+>?"
    r"|<(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*+>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?""",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_SEPARATORS = re.compile(r"\s*+[|·•»›>/–—-]\s++")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")

# HTML tags grouped by their role in a page.
LAYOUT_TAGS = frozenset("article body center div form html main section td".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer header menu nav object select svg video".split()
)
_BLOCK_TAGS = LAYOUT_TAGS | frozenset(
    """address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer
    h1 h2 h3 h4 h5 h6 header hgroup hr li menu nav ol p pre summary table tbody tfoot th thead tr
    ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"td", "th", "tr"},
}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}}

# Keywords that indicate boilerplate in a class, id or ARIA role. The strong ones are technical
# terms; the rest are common words that could also be the topic of a section.
_STRONG_BOILERPLATE_NAMES = frozenset(
    """ad ads adsense advert advertisement adverts breadcrumb breadcrumbs byline comment commentlist
    comments contentinfo disqus footer gdpr masthead menubar nav navbar newsletter pager paywall
    popup promo sidebar signup sponsored subscribe toolbar topbar""".split()
)
_BOILERPLATE_NAMES = _STRONG_BOILERPLATE_NAMES | frozenset(
    """advertising alert banner complementary consent cookie cookies copyright dialog disclaimer
    discussion foot header login menu modal navigation notice notices pagination recommended related
    replies reply respond search share sharing social sponsor trending""".split()
)
# Keywords that only describe a container's position or shape, as in "top-menu-bar".
_GENERIC_CONTAINER_NAMES = frozenset(
    """area articles bar block body bottom box button buttons container form icons item left link
    links list main page panel posts reader right section site slot stories this thread top user
    widget wrap wrapper""".split()
)
# Classes that mark the article itself.
_ARTICLE_NAMES = frozenset("article entry hentry post story".split())
# Prefixes of modifier classes, which only describe the element, e.g. "has-sidebar" or "tag-cookies".
_MODIFIER_PREFIXES = ("category-", "has-", "is-", "no-", "tag-", "with-", "without-")

# Text weights for possible boilerplate (a form or an ambiguous name) and clearly named boilerplate.
_DOUBTFUL, _NAMED = 0.25, 0.0001


@dataclass(eq=False)
class Element:
    """An HTML element, with its nearest ``block``, ``layout`` container, ``article`` and ``box``.

    A ``div`` that has no class and wraps a single line is not a container. A box is a likely
    boilerplate element that lowers the ``weight`` of its text. An ``excusable`` element is exempt
    if it contains a heading.
    """

    tag: str
    parent: Element | None = None
    classes: str = ""
    is_header: bool = False
    weight: float = 1.0
    excusable: bool = False
    has_blocks: bool = False
    has_heading: bool = False
    has_headline: bool = False
    chars: int = 0
    lines: int = 0
    block: Element = field(init=False)
    layout: Element = field(init=False)
    article: Element | None = None
    box: Element | None = None

    def __post_init__(self) -> None:
        self.block = self if self.tag in _BLOCK_TAGS else self.parent.block
        self.layout = self
        self.article = (
            self if self.tag == "article" else self.parent and self.parent.article
        )
        self.has_heading, self.has_headline = self.tag in HEADING_TAGS, self.tag in (
            "h1",
            "main",
        )


@dataclass
class Line:
    """A block's ``text``, with its non-link character count (``chars``) and line ``number``."""

    text: str
    chars: int
    element: Element
    number: int


def _build_element(tag: str, raw_attributes: str, parent: Element) -> Element:
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE.findall(raw_attributes)
    }
    labels = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    ).split()
    if tag in HEADING_TAGS or tag in ("html", "body", "main"):
        labels = []
    base_labels = (
        label for label in labels if not label.startswith(_MODIFIER_PREFIXES)
    )
    token_sets = (
        {token.lower() for token in _NAME_TOKEN.findall(label)} for label in base_labels
    )
    token_sets = [tokens for tokens in token_sets if tokens & _BOILERPLATE_NAMES]
    signals = set().union(*token_sets) & _BOILERPLATE_NAMES | {tag} & _BOILERPLATE_TAGS
    make_element = partial(
        Element, tag, parent, attributes.get("class", ""), signals == {"header"}
    )
    if "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style", "")):
        return make_element(0)
    is_title_block = signals == {"header"} and parent.article is not None
    if tag in _BOILERPLATE_TAGS:
        return make_element(0, is_title_block)
    if any(
        not tokens - _BOILERPLATE_NAMES - _GENERIC_CONTAINER_NAMES
        for tokens in token_sets
    ):
        return make_element(
            _NAMED, is_title_block or (tag, signals) == ("section", {"discussion"})
        )
    if tag == "form":
        return make_element(_DOUBTFUL)
    may_be_topic = not signals & _STRONG_BOILERPLATE_NAMES
    is_article = tag == "article" or not _ARTICLE_NAMES.isdisjoint(labels)
    is_content = (
        not token_sets or is_article or (may_be_topic and tag not in ("div", "ul"))
    )
    return make_element(1 if is_content else _DOUBTFUL, may_be_topic)


class _PageParser:
    """Tracks open elements and collects lines, tolerating missing and unmatched end tags."""

    def __init__(self) -> None:
        self.current = Element("html")
        self.elements, self.lines = [self.current], []
        self._open = Counter()
        self._parts = []
        self._chars = 0
        self._muted_by = None

    def add_text(self, raw_text: str) -> None:
        if self._muted_by is None:
            text = html.unescape(_OVERLONG_REFERENCE.sub("�", raw_text))
            self._parts.append(text)
            if (not self._open["a"] or self._open["h1"]) and not _SEPARATORS.fullmatch(
                text
            ):
                self._chars += len(text.strip())

    def end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            chars = min(self._chars, len(text))
            self.lines.append(Line(text, chars, self.current, len(self.lines)))
            self.current.chars += chars
            self.current.lines += 1
        self._parts, self._chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            self._muted_by = None
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                open_tag := self.current.block.tag
            ) == "p" or open_tag in tags_to_close:
                self.end(open_tag)
        if tag == "br":
            self._line_break()
        elif tag not in _VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            self.current = _build_element(tag, attributes, self.current)
            self.elements.append(self.current)
            self._open[tag] += 1
            if (
                self.current.weight < 1
                and tag not in _BLOCK_TAGS
                and not self._open["pre"]
            ):
                self._muted_by = self._muted_by or self.current

    def end(self, tag: str) -> None:
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            if self.current.tag in _BLOCK_TAGS or tag in _BLOCK_TAGS:
                self.end_line()
            if self.current is self._muted_by:
                self._muted_by = None
            closed_tag, self.current = self.current.tag, self.current.parent
            self._open[closed_tag] -= 1

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace and two in a row as a paragraph break."""
        while self._parts and self._parts[-1].isspace() and self._parts[-1] != "\v":
            self._parts.pop()
        if self._parts[-1:] == ["\v"]:
            self.end_line()
        else:
            self._parts.append("\v")


def _propagate_element_properties(elements: list[Element]) -> None:
    """Aggregate content statistics bottom-up, then propagate layout, box and weight top-down."""
    root = elements[0]
    for element in reversed(elements[1:]):
        parent = element.parent
        if element.has_headline or element.weight == 1:
            parent.chars += element.chars
        parent.lines += element.lines
        parent.has_heading |= element.has_heading
        parent.has_headline |= element.has_headline
        parent.has_blocks |= element.has_blocks or element.tag in _BLOCK_TAGS
    for element in elements[1:]:
        parent = element.parent
        is_distinct = element.has_blocks and (element.tag != "div" or element.classes)
        if element.tag not in LAYOUT_TAGS or (element.lines < 2 and not is_distinct):
            element.layout = parent.layout
        is_exempt = element.has_heading and element.excusable
        if element.has_headline and not element.is_header:
            is_exempt |= 2 * element.chars > root.chars
        is_box = element.weight < 1 and (element.block is element or element.has_blocks)
        element.box = element if is_box and not is_exempt else parent.box
        element.weight = parent.weight * (
            element.weight if element.box is element else 1
        )


def extract_lines(source: str) -> list[Line]:
    """Return the text blocks in document order, with entities decoded and whitespace collapsed."""
    parser, offset = _PageParser(), 0
    for match in _MARKUP.finditer(source):
        if match.start() > offset:
            parser.add_text(source[offset : match.start()])
        offset = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if closing_slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.add_text(source[offset:])
    parser.end_line()
    _propagate_element_properties(parser.elements)
    return parser.lines
