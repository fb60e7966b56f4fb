"""Parse an HTML page into blocks of visible text, each linked to its containing element."""

import re
from collections.abc import Callable
from html.parser import HTMLParser
from typing import NamedTuple

# Tags grouped by how they are rendered.
HEADING_TAGS = {*"h1 h2 h3 h4 h5 h6".split()}
_NON_CONTENT_TAGS = {
    *"script style title noscript template svg iframe object select textarea button canvas video audio".split()
}
_VOID_TAGS = {
    *"area base br col embed hr img input link meta param source track wbr".split()
}
_INLINE_TAGS = {
    *"""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q ruby s samp small span
    strike strong sub sup time tt u var""".split()
}
# Maps a start tag to the open elements it implicitly closes, whose end tags are optional.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_TAGS |= {"tr": {"td", "th", "tr"}, "body": {"head"}}

# HTML tags and ARIA roles that mark boilerplate.
_BOILERPLATE_TAGS = {*"aside dialog footer form header menu nav".split()}
_BOILERPLATE_ROLES = {
    *"alert banner complementary contentinfo dialog menu menubar navigation search toolbar".split()
}
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STEM_LENGTH = 6
# Numeric character references too long to be a code point, which may also exceed Python's int conversion limit.
_OVERLONG_CHAR_REF_PATTERN = re.compile("&#[0-9]{64,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Element(NamedTuple):
    """An element that contains blocks. ``parent`` is an index into the page's element list, where the root is 0.

    ``names`` holds the stems of its class, id and itemprop attributes (see ``extract_stems``). ``is_furniture`` is
    true if the element is hidden or its tag or role marks it as boilerplate.
    """

    tag: str
    parent: int
    classes: str = ""
    names: frozenset[str] = frozenset()
    is_furniture: bool = False


class Block(NamedTuple):
    """Text between two block-level tags or line breaks, with character references decoded and whitespace collapsed.

    If the block continues the previous one across an inline element, ``glue`` is the separator between the two.
    """

    text: str
    element: int
    link_share: float
    glue: str | None = None


def extract_stems(names: str) -> frozenset[str]:
    """Return the lowercase prefix of each word in the class names, so that 'comments' and 'commentaire' match."""
    return frozenset(
        word[:_STEM_LENGTH].lower() for word in _NAME_WORD_PATTERN.findall(names)
    )


def parse_blocks(
    html: str,
    should_split_inline: Callable[[frozenset[str]], bool] = lambda names: False,
) -> tuple[list[Element], list[Block]]:
    """Parse a page into its elements and blocks, in document order. Unclosed and stray tags are tolerated.

    Outside code, an inline element gets its own blocks if ``should_split_inline`` returns true for its ``names``.
    """
    parser = _BlockParser(should_split_inline)
    parser.feed(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", html))
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


def _extract_element_stems(tag: str, attributes: dict[str, str]) -> frozenset[str]:
    """Return the stems of an element's class, itemprop and id attributes.

    The id is ignored on headings or if it has more than two stems. Such ids are anchors generated from a title, so
    they describe the element's topic rather than its role.
    """
    id_stems = extract_stems(attributes.get("id", ""))
    class_stems = extract_stems(
        f"{attributes.get('class', '')} {attributes.get('itemprop', '')}"
    )
    return (
        class_stems
        if tag in HEADING_TAGS or len(id_stems) > 2
        else class_stems | id_stems
    )


class _BlockParser(HTMLParser):
    def __init__(self, should_split_inline: Callable[[frozenset[str]], bool]):
        super().__init__()
        self.elements = [Element("", 0)]
        self.blocks = []
        self._sets_apart = should_split_inline
        self._current, self._open_counts = 0, {}
        self._parts = []
        self._linked = 0
        self._in_link = False
        self._glue = None
        self._unseen_tag, self._unseen_depth = None, 0
        # Per inline tag, a stack recording whether each open element was split into its own blocks.
        self._inline: dict[str, list[bool]] = {tag: [] for tag in _INLINE_TAGS}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        is_hidden = (
            "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
        )
        if self._unseen_depth:
            self._unseen_depth += tag == self._unseen_tag
        elif tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self.end_block()
        elif tag in _NON_CONTENT_TAGS or (is_hidden and tag in _INLINE_TAGS):
            self._unseen_tag, self._unseen_depth = tag, 1
        else:
            self._open(tag, attributes, is_hidden)

    def handle_endtag(self, tag: str) -> None:
        if self._unseen_depth:
            self._unseen_depth -= tag == self._unseen_tag
        elif tag not in _VOID_TAGS:
            self._in_link &= tag != "a"
            if tag not in _INLINE_TAGS or (
                self._inline[tag] and self._inline[tag].pop()
            ):
                self.end_block(is_inline=tag in _INLINE_TAGS)
                while self._open_counts.get(tag) and self._close() != tag:
                    continue

    def handle_data(self, data: str) -> None:
        if not self._unseen_depth:
            self._parts.append(data)
            self._linked += len(data.strip()) if self._in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unrecognized sections."""
        return self.parse_bogus_comment(i, report)

    def end_block(self, is_inline: bool = False) -> None:
        raw_text = "".join(self._parts)
        separator = (
            " " if self._glue is not None and raw_text[:1].isspace() else self._glue
        )
        if text := " ".join(raw_text.split()):
            self.blocks.append(
                Block(
                    text, self._current, min(1.0, self._linked / len(text)), separator
                )
            )
            separator = " " if raw_text[-1].isspace() else ""
        self._parts, self._linked, self._glue = [], 0, separator if is_inline else None

    def _open(self, tag: str, attributes: dict[str, str], is_hidden: bool) -> None:
        names = (
            _extract_element_stems(tag, attributes)
            if attributes and tag not in ("html", "body")
            else frozenset()
        )
        if tag in _INLINE_TAGS:
            self._in_link |= tag == "a" and "href" in attributes
            in_code = self._inline["code"] or self._open_counts.get("pre")
            self._inline[tag].append(
                bool(names) and not in_code and self._sets_apart(names)
            )
            if not self._inline[tag][-1]:
                return
        self.end_block(is_inline=tag in _INLINE_TAGS)
        tags_to_close = (
            () if tag in _INLINE_TAGS else ("p", *_IMPLICITLY_CLOSED_TAGS.get(tag, ()))
        )
        while self.elements[self._current].tag in tags_to_close:
            self._close()
        # A header inside an article or section contains the content's title, so it is not site boilerplate.
        is_content_header = tag == "header" and (
            self._open_counts.get("article") or self._open_counts.get("section")
        )
        is_boilerplate = (
            is_hidden
            or (tag in _BOILERPLATE_TAGS and not is_content_header)
            or attributes.get("role") in _BOILERPLATE_ROLES
        )
        self.elements.append(
            Element(
                tag, self._current, attributes.get("class", ""), names, is_boilerplate
            )
        )
        self._current = len(self.elements) - 1
        self._open_counts[tag] = self._open_counts.get(tag, 0) + 1

    def _close(self) -> str:
        element = self.elements[self._current]
        self._current = element.parent
        self._open_counts[element.tag] -= 1
        return element.tag
