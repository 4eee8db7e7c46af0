"""Parse an HTML page into a tree of layout elements with text blocks as leaves."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML tags, grouped by their role in page layout.
LAYOUT_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main menu nav "
    "ol p pre section summary table td th tr ul".split()
)
UNRENDERED_TAGS = frozenset(
    "audio canvas datalist iframe noscript object script select style svg template textarea title "
    "video".split()
)
INLINE_TAGS = frozenset("a b cite em font i ins small span strong sub sup time".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | {"p", "pre"}
CONTROL_TAGS = frozenset(("button", "label"))
# Maps a start tag to the open elements it implicitly closes, since HTML allows omitted end tags.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
NAMING_ATTRIBUTES = frozenset(("class", "id", "role", "itemprop", "aria-label"))
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
# As in browsers, elements nested deeper than this are flattened into siblings.
MAX_DEPTH = 256
ROOT, TEXT = "#root", "#text"


@dataclass(slots=True)
class Node:
    """An element or a text block. Nodes are listed in document order, parents before children.

    A text block has ``names`` if a single named inline element, such as a span, wraps all of it.
    """

    tag: str
    parent: int
    depth: int
    names: str = ""
    text: str = ""
    link_chars: int = 0


def parse_page(html: str) -> list[Node]:
    """Parse possibly malformed HTML into a list of nodes, starting with the root.

    Character references are decoded, and whitespace within a block, including line breaks, is
    collapsed to single spaces. Scripts, styles, comments and other unrendered content are dropped.
    """
    builder = _TreeBuilder()
    builder.feed(OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    builder.close()
    return builder.nodes


@dataclass
class _TextBlock:
    pieces: list[str] = field(default_factory=list)
    link_chars: int = 0
    # The named inline element that starts the block, and the count of open elements with its tag.
    names: str = ""
    wrapper: str = ""
    open_wrappers: int = 0

    def enter(self, tag: str, names: str) -> None:
        if names and not self.pieces and not self.open_wrappers:
            self.wrapper, self.names = tag, names
        self.open_wrappers += tag == self.wrapper

    def leave(self, tag: str) -> None:
        if tag == self.wrapper:
            self.open_wrappers -= 1
            self.wrapper = tag if self.open_wrappers else ""

    def add(self, text: str, linked: bool) -> None:
        is_blank = text.isspace()
        if self.pieces or not is_blank:
            self.pieces.append(text)
            self.link_chars += len(text) * linked
        if not (is_blank or self.open_wrappers):
            self.names = ""


class _TreeBuilder(HTMLParser):
    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea")

    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node(ROOT, -1, 0)]
        self._open, self._open_tags = [0], Counter()
        self._block = _TextBlock()
        # Depth of the open element stack when the current link started; 0 outside links.
        self._link_depth = 0
        # Open tag counts within an unrendered element. The first key is that element's own tag.
        self._unrendered = Counter()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "body" or tag in LAYOUT_TAGS and self._unrendered == {"title": 1}:
            self._unrendered.clear()
        if (
            tag == "p" == self._current
            and next(iter(self._unrendered), None) in INLINE_TAGS
        ):
            self._unrendered.clear()
        if (
            self._unrendered
            or tag in UNRENDERED_TAGS
            or tag in INLINE_TAGS
            and _is_hidden(attrs)
        ):
            self._unrendered[tag] += 1
        elif tag in LAYOUT_TAGS:
            self._open_element(tag, _extract_names(attrs))
        elif "-" in tag and not self._block.pieces and self._current not in PROSE_TAGS:
            # For a custom element between blocks, such as <site-footer>, use the tag as a name.
            self._open_element(tag, f"{tag} {_extract_names(attrs)}")
        elif tag in INLINE_TAGS:
            self._block.enter(tag, _extract_names(attrs))
            if tag == "a":
                self._link_depth = len(self._open) * any(
                    name == "href" for name, _ in attrs
                )
        elif tag == "br":
            self._block.add(" ", linked=False)
        elif tag == "hr":
            self._end_block()

    def handle_endtag(self, tag: str) -> None:
        if self._unrendered[tag]:
            self._unrendered[tag] -= 1
            if not next(iter(self._unrendered.values())):
                self._unrendered.clear()
        elif tag in INLINE_TAGS:
            self._block.leave(tag)
            if tag == "a":
                self._link_depth = 0
        elif self._open_tags[tag]:
            self._unrendered.clear()
            self._end_block()
            while self._close_element() != tag:
                pass
        elif tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._unrendered:
            self._block.add(data, linked=self._link_depth > 0)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do; the base class rejects most such markup."""
        return self.parse_bogus_comment(start)

    def updatepos(self, start: int, end: int) -> int:
        """Skip line number tracking, which is unused here."""
        return end

    def close(self) -> None:
        """Finish parsing. A truncated trailing tag or comment is dropped, not emitted as text."""
        if not re.match(r"<[a-zA-Z/!?]", self.rawdata):
            super().close()
        self._end_block()

    @property
    def _current(self) -> str:
        return self.nodes[self._open[-1]].tag

    def _open_element(self, tag: str, names: str) -> None:
        self._end_block()
        tags_to_close = IMPLIED_END_TAGS.get(tag, ())
        while (
            self._current in tags_to_close
            or self._current == "p"
            and tag not in CONTROL_TAGS
        ):
            self._close_element()
        parent = self._open[min(len(self._open), MAX_DEPTH) - 1]
        self._open.append(len(self.nodes))
        self._open_tags[tag] += 1
        self.nodes.append(Node(tag, parent, self.nodes[parent].depth + 1, names))

    def _close_element(self) -> str:
        tag = self.nodes[self._open.pop()].tag
        self._open_tags[tag] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag

    def _end_block(self) -> None:
        block = self._block
        if block.pieces or block.names:
            self._block = _TextBlock()
            if text := " ".join("".join(block.pieces).split()):
                parent = self._open[-1]
                link_chars = min(block.link_chars, len(text))
                depth = self.nodes[parent].depth + 1
                self.nodes.append(
                    Node(TEXT, parent, depth, block.names, text, link_chars)
                )


def _is_hidden(attrs: list) -> bool:
    return any(
        name == "hidden" or name == "style" and HIDDEN_STYLE_PATTERN.search(value or "")
        for name, value in attrs
    )


def _extract_names(attrs: list) -> str:
    """Join the values of the naming attributes, appending "hidden" for hidden elements.

    Hidden layout elements are labelled rather than dropped, since a script may reveal them.
    """
    if not attrs:
        return ""
    names = [value for name, value in attrs if name in NAMING_ATTRIBUTES and value]
    return " ".join(names + ["hidden"] * _is_hidden(attrs))
