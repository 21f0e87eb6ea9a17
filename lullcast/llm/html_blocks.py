"""Parse an HTML page into a sequence of leaf blocks: the text between block-level tags."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Tags grouped by their rendering and closing rules in the HTML standard.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rb rp "
    "rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "iframe noscript script select style svg template textarea title".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")

# Truncate paths to their innermost names to avoid quadratic time on deeply nested markup.
_MAX_PATH_NAMES = 64


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. `path` holds the distinct tags and class/ID tokens from the root to it."""

    tag: str
    path: tuple[str, ...]
    container: "Element | None"
    depth: int
    hidden: bool


@dataclass(slots=True)
class Block:
    """A leaf block of text.

    `path` is the path of the innermost element enclosing all the text, and `element` is the
    nearest enclosing block-level element.
    """

    text: str
    path: tuple[str, ...]
    element: Element
    linked_share: float


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed.

    A `<br>` ends a block. Unclosed paragraphs, list items and table cells are closed implicitly,
    as in a browser, and unmatched end tags are ignored.
    """
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open = [Element("", (), None, 0, False)]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._linked = 0
        self._around: Element | None = None
        self._shallowest = 0

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        current_element = self._open[-1]
        if _is_block_boundary(tag):
            if not current_element.hidden:
                self._end_block()
            tags_to_close = (
                {"p", *_IMPLIED_END_TAGS.get(tag, ())} if tag not in _VOID_TAGS else ()
            )
            while (sibling_tag := _block_element(self._open[-1]).tag) in tags_to_close:
                self.handle_endtag(sibling_tag)
        if tag not in _VOID_TAGS:
            self._open.append(
                _make_child_element(self._open[-1], tag, dict(attributes))
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while (closed_element := self._open.pop()).tag != tag:
                self._open_tags[closed_element.tag] -= 1
            self._open_tags[tag] -= 1
            self._shallowest = min(self._shallowest, len(self._open))
            if _is_block_boundary(tag) and not closed_element.hidden:
                self._end_block()
        elif tag in ("p", "br"):
            self._end_block()

    def handle_data(self, data: str) -> None:
        if self._open[-1].hidden:
            return
        self._parts.append(data)
        if data and not data.isspace():
            if self._around is None:
                self._shallowest = len(self._open)
            self._around = self._open[self._shallowest - 1]
            self._linked += len(data) * bool(self._open_tags["a"])

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do; the base class may raise on it."""
        return self.parse_bogus_comment(start)

    def close(self) -> None:
        if re.match(r"<[a-zA-Z/!?]", self.rawdata):
            self.rawdata = ""  # The page was truncated inside a tag.
        super().close()
        self._end_block()

    def _end_block(self) -> None:
        if self._around is not None:
            text = " ".join("".join(self._parts).split())
            link_density = min(self._linked / len(text), 1)
            self.blocks.append(
                Block(
                    text, self._around.path, _block_element(self._around), link_density
                )
            )
        self._parts, self._linked, self._around = [], 0, None


def _is_block_boundary(tag: str) -> bool:
    return tag not in _INLINE_TAGS and tag not in _HIDDEN_TAGS


def _block_element(element: Element) -> Element:
    return element.container if element.tag in _INLINE_TAGS else element


def _make_child_element(
    parent: Element, tag: str, attributes: dict[str, str | None]
) -> Element:
    path_tokens = [tag]
    is_hidden = parent.hidden or tag in _HIDDEN_TAGS
    # Page-level classes such as "has-sidebar" carry no signal about individual blocks.
    if attributes and tag not in ("html", "body"):
        attribute_text = " ".join(
            attributes.get(name) or "" for name in _NAMING_ATTRIBUTES
        )
        path_tokens += (
            token.lower() for token in re.findall("[A-Z]?[a-z]+|[A-Z]+", attribute_text)
        )
        style = (attributes.get("style") or "").replace(" ", "")
        is_hidden |= "hidden" in attributes or "display:none" in style
    path = tuple(dict.fromkeys((*parent.path, *path_tokens)))[-_MAX_PATH_NAMES:]
    container = _block_element(parent)
    return Element(tag, path, container, container.depth + 1, is_hidden)
