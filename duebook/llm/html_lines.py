"""Parse the visible text of a web page into lines annotated with markup features."""

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple


class Zone(IntEnum):
    """The page region of a line according to its markup, ordered from boilerplate to article content."""

    FURNITURE = 0
    UNMARKED = 1
    MAIN = 2
    ARTICLE = 3


class Line(NamedTuple):
    """The text of one block. Lines with the same ``container`` are siblings in the page.

    ``is_link`` is true if the line has no words outside its links, as in a menu item.
    """

    text: str
    zone: int
    container: int
    is_headline: bool
    is_link: bool


def _word_set(words: str) -> frozenset[str]:
    return frozenset(words.split())


# HTML tag categories: void elements, elements not rendered as text, text blocks and block containers.
_VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_INVISIBLE_TAGS = _word_set(
    "audio button canvas datalist iframe noscript object script select style svg template textarea "
    "title video"
)
_TEXT_BLOCK_TAGS = _word_set(
    "address caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary td th tr"
)
_CONTAINER_TAGS = _word_set(
    "article aside blockquote body center details dialog div dl fieldset figure footer form header hgroup "
    "html main menu nav ol section table ul"
)
_LINE_BREAK_TAGS = _TEXT_BLOCK_TAGS | _CONTAINER_TAGS | {"br", "hr"}

# Open elements that each start tag implicitly closes, where HTML makes their end tags optional.
_IMPLIED_END_TAGS = {
    "li": ["li"],
    "dd": ["dd", "dt"],
    "dt": ["dd", "dt"],
    "td": ["td", "th"],
    "th": ["td", "th"],
}
_IMPLIED_END_TAGS["tr"] = ["tr"]

# Boilerplate is identified by tag, by ARIA role, or by a keyword in a class or id.
_BOILERPLATE_TAGS = _word_set("aside dialog footer form menu nav")
_BOILERPLATE_ROLES = _word_set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search"
)
_BOILERPLATE_WORDS = _word_set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies footer masthead menu nav navbar navigation newsletter notice pagination popup promo related "
    "share sidebar social sponsor sponsored subscribe"
)

# A class with one of these prefixes describes the element's context or topic rather than its role.
_MODIFIER_WORDS = _word_set("category has no tag with without")

# Exact class names and ids treated as equivalent to <article> and <main>.
_ARTICLE_NAMES = _word_set(
    "article article-body article-content entry entry-content post post-body post-content"
)
_MAIN_NAMES = _word_set("content main main-content")


def _words(names: set[str]) -> set[str]:
    """Tokenize class names and ids into lowercase words, skipping names with a modifier prefix."""
    tokens = set()
    for name in names:
        words = [word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)]
        if _MODIFIER_WORDS.isdisjoint(words[:1]):
            tokens.update(words)
    return tokens


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or "display:none" in (
        attributes.get("style") or ""
    ).replace(" ", "")


class _Element(NamedTuple):
    tag: str
    zone: Zone
    container: int
    is_visible: bool


def _classify_zone(
    tag: str, attributes: dict[str, str | None], parent_zone: Zone
) -> Zone:
    role = attributes.get("role")
    # Some sites wrap the whole page in a <form>, so accept the main element even inside boilerplate.
    if "main" in (tag, role):
        return max(parent_zone, Zone.MAIN)
    if parent_zone == Zone.FURNITURE or tag in ("html", "body"):
        return parent_zone
    names = set(f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split())
    words = _words(names)
    is_page_header = parent_zone == Zone.UNMARKED and (
        tag == "header" or "header" in words
    )
    if (
        is_page_header
        or tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or words & _BOILERPLATE_WORDS
    ):
        return Zone.FURNITURE
    if (
        "article" in (tag, role)
        or names & _ARTICLE_NAMES
        or attributes.get("itemprop") == "articleBody"
    ):
        return Zone.ARTICLE
    return max(parent_zone, Zone.MAIN) if names & _MAIN_NAMES else parent_zone


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.title = ""
        self.lines: list[Line] = []
        self._open = [_Element("", Zone.UNMARKED, 0, True)]
        self._open_tags: Counter[str] = Counter()
        self._open_in_container: Counter[tuple[str, int]] = Counter()
        self._containers = 0
        self._text: list[str] = []
        self._text_owner = self._open[0]
        self._has_link = self._has_own_word = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _LINE_BREAK_TAGS and self._open[-1].is_visible:
            self.end_line()
        if tag in _VOID_TAGS:
            return
        if tag in _LINE_BREAK_TAGS:
            for implied_tag in ["p", *_IMPLIED_END_TAGS.get(tag, [])]:
                if self._open_in_container[implied_tag, self._open[-1].container]:
                    self.handle_endtag(implied_tag)
        parent, attributes = self._open[-1], dict(attrs)
        container = parent.container
        if tag in _CONTAINER_TAGS or tag in _INVISIBLE_TAGS:
            container = self._containers = self._containers + 1
        is_visible = (
            parent.is_visible
            and tag not in _INVISIBLE_TAGS
            and not _is_hidden(attributes)
        )
        self._open.append(
            _Element(
                tag, _classify_zone(tag, attributes, parent.zone), container, is_visible
            )
        )
        self._open_tags[tag] += 1
        self._open_in_container[tag, container] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            element = self._open[-1]
            if element.tag in _LINE_BREAK_TAGS and element.is_visible:
                self.end_line()
            self._open.pop()
            self._open_tags[element.tag] -= 1
            self._open_in_container[element.tag, element.container] -= 1
            if element.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.tag == "title":
            self.title = self.title or data
        if not element.is_visible or (not self._text and data.isspace()):
            return
        # Exclude inline boilerplate, such as a marked advert, from the surrounding line of text.
        if self._text and element.zone != self._text_owner.zone:
            if element.zone == Zone.FURNITURE:
                return
            if self._text_owner.zone == Zone.FURNITURE:
                self.end_line()
        if not self._text:
            self._text_owner = element
        self._text.append(data)
        if self._open_tags["a"]:
            self._has_link = True
        elif not self._has_own_word:
            self._has_own_word = any(map(str.isalnum, data))

    def end_line(self) -> None:
        if text := " ".join("".join(self._text).split()):
            element = self._text_owner
            is_headline = self._open_tags["h1"] > 0
            is_link = self._has_link and not self._has_own_word and not is_headline
            self.lines.append(
                Line(text, int(element.zone), element.container, is_headline, is_link)
            )
        self._text, self._has_link, self._has_own_word = [], False, False


def parse_page(html: str) -> tuple[str, list[Line]]:
    """Return a page's title and lines, tolerating malformed HTML. Both blocks and ``<br>`` end a line."""
    parser = _LineParser()
    # Browsers treat marked sections as comments, but some versions of HTMLParser fail on them.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_line()
    return parser.title, parser.lines
