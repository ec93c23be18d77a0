"""Parse possibly malformed HTML into trees of block elements with text blocks as leaves."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Block-level tags, grouped by semantic role.
TAG_FAMILIES = {
    "article": "article",
    "main": "main",
    "navigation": "nav menu",
    "header": "header",
    "footer": "footer address",
    "aside": "aside dialog",
    "form": "form fieldset legend",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p",
    "quote": "blockquote pre figure figcaption",
    "list": "ul ol dl li dt dd",
    "table": "table caption thead tbody tfoot tr td th",
    "box": "div section center details summary hgroup",
}
# Keywords in class, id, role and similar attributes, grouped by the element role they suggest.
HINT_FAMILIES = {
    "content_hint": "article body content entry main post prose story text",
    "menu_hint": "breadcrumb crumb menu nav navbar navigation pager pagination tag toolbar",
    "frame_hint": "bottom colophon contentinfo copyright foot footer header masthead top topbar",
    "sidebar_hint": "aside complementary popular rail recommended related side sidebar widget",
    "notice_hint": "alert consent cookie dialog disclaimer gdpr modal notice overlay popup",
    "advert_hint": "ad adv advert advertisement advertising banner promo sponsor sponsored",
    "comment_hint": "comment discussion disqus feedback replies reply respond response thread",
    "action_hint": "login newsletter search share sharing signup social subscribe",
}
# "content_first" distinguishes class="post has-comments" from class="post-comments".
MARKS = (*TAG_FAMILIES, *HINT_FAMILIES, "content_first")

_HINT_ATTRIBUTES = {"class", "id", "role", "itemprop", "aria-label"}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template textarea"
    " title video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLICIT_CLOSE_RULES = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_OPEN_MARKUP = re.compile(r"<[!/?a-zA-Z]")
_HINT_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def mark(*names: str) -> int:
    """Return the bitmask for the given ``MARKS`` names."""
    return sum(1 << MARKS.index(name) for name in names)


_TAG_MARKS = {
    tag: mark(name) for name, tags in TAG_FAMILIES.items() for tag in tags.split()
}
_HINT_MARKS = {
    word + suffix: mark(name)
    for name, words in HINT_FAMILIES.items()
    for word in words.split()
    for suffix in ("", "s")
}


@dataclass(slots=True)
class Node:
    """A block element or a ``text`` block. ``end`` is the exclusive end index of its subtree."""

    parent: int
    end: int
    marks: int = 0
    text: str = ""
    link_chars: int = 0
    inline_tags: int = 0


def parse_pages(pages: list[str]) -> list[Node]:
    """Parse pages into one node list in document order. Each page has one root, with parent -1."""
    nodes: list[Node] = []
    for html in pages:
        builder = _TreeBuilder(nodes)
        builder.feed(_sanitize_html(html))
        builder.close()
    return nodes


class _TreeBuilder(HTMLParser):
    """HTML parser that appends one page to ``nodes``.

    The ``open`` stack holds each open element's tag and node index, which is ``None`` if hidden.
    """

    def __init__(self, nodes: list[Node]) -> None:
        super().__init__()
        self.nodes = nodes
        self.open: list[tuple[str, int | None]] = [("", len(nodes))]
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.link_chars = self.inline_tags = self.link_depth = 0
        nodes.append(Node(-1, 0))

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        is_block = tag in _TAG_MARKS or "-" in tag
        if is_block:
            while self.open[-1][0] == "p" or self.open[-1][
                0
            ] in _IMPLICIT_CLOSE_RULES.get(tag, ()):
                self._close_element()
        parent = self.open[-1][1]
        if tag in _VOID_TAGS:
            if tag in ("br", "hr") and parent is not None:
                self._end_block()
        elif parent is None or tag in _HIDDEN_TAGS or _is_hidden(tag, attributes):
            self._open_element(tag, None)
        elif is_block:
            self._end_block()
            self._open_element(tag, len(self.nodes))
            self.nodes.append(
                Node(
                    parent, 0, _TAG_MARKS.get(tag, 0) | _extract_hint_marks(attributes)
                )
            )
        else:
            self.inline_tags += tag not in ("html", "head", "body")
            if tag == "a":
                self.link_depth = len(self.open)

    def handle_endtag(self, tag: str) -> None:
        if self.open_tags[tag]:
            while self._close_element() != tag:
                pass
        elif tag == "a":
            self.link_depth = 0
        elif tag in ("p", "br") and self.open[-1][1] is not None:
            self._end_block()

    def handle_data(self, data: str) -> None:
        if self.open[-1][1] is not None:
            self.pieces.append(data)
            if self.link_depth:
                self.link_chars += len(data.strip())

    def close(self) -> None:
        # Don't emit a tag or comment truncated by the end of the page as text.
        if not _OPEN_MARKUP.match(self.rawdata):
            super().close()
        while self.open:
            self._close_element()

    def _open_element(self, tag: str, node_index: int | None) -> None:
        self.open.append((tag, node_index))
        self.open_tags[tag] += 1

    def _close_element(self) -> str:
        tag, node_index = self.open[-1]
        if node_index is not None:
            self._end_block()
            self.nodes[node_index].end = len(self.nodes)
        self.open.pop()
        self.open_tags[tag] -= 1
        if len(self.open) < self.link_depth:
            self.link_depth = 0
        return tag

    def _end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            parent = self.open[-1][1]
            end = len(self.nodes) + 1
            link_chars = min(self.link_chars, len(text))
            self.nodes.append(Node(parent, end, 0, text, link_chars, self.inline_tags))
        self.pieces, self.link_chars, self.inline_tags = [], 0, 0


def _sanitize_html(html: str) -> str:
    """Strip a leading BOM and rewrite ``<![`` sections and overlong character references.

    Browsers accept both constructs, but Python's parser may reject them.
    """
    html = html.removeprefix("\ufeff").replace("<![", "<! [")
    return _OVERLONG_REFERENCE.sub("\ufffd", html)


def _is_hidden(tag: str, attributes: list[tuple[str, str | None]]) -> bool:
    """Return whether an element's attributes hide it.

    ``<html>`` and ``<body>`` always count as visible, since a script is expected to reveal them.
    """
    for name, value in attributes:
        if (
            name == "hidden"
            or name == "style"
            and value
            and _HIDING_STYLE.search(value)
        ):
            return tag not in ("html", "body")
    return False


def _extract_hint_marks(attributes: list[tuple[str, str | None]]) -> int:
    marks = 0
    for attribute, value in attributes:
        for token in value.split() if value and attribute in _HINT_ATTRIBUTES else ():
            for word in _HINT_WORD.findall(token):
                marks |= _HINT_MARKS.get(word.lower(), 0)
            if marks == mark("content_hint"):
                marks |= mark("content_first")
    return marks
