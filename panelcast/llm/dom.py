"""Parse HTML into a simplified DOM of containers and text blocks."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

TEXT_TAG = "#text"

# Elements whose content is never rendered as text.
NON_CONTENT_TAGS = frozenset(
    "script style title template noscript iframe svg canvas object select textarea button".split()
)
# Elements without an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that contain a block of text.
TEXT_BLOCK_TAGS = frozenset(
    "p h2 h3 h4 h5 h6 li dt dd blockquote pre th caption figcaption summary".split()
)
# Elements that group blocks. Includes h1 so that the main heading gets its own node.
CONTAINER_TAGS = frozenset(
    """h1 div section article main header footer nav aside form menu dialog address center details fieldset figure
    hgroup table tr td ul ol dl""".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": ("li",),
    **dict.fromkeys(("dt", "dd"), ("dt", "dd")),
    **dict.fromkeys(("td", "th"), ("td", "th")),
    "tr": ("tr", "td", "th"),
}
# Tags and class, id or role keywords that indicate boilerplate around an article.
BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adv advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe""".split()
)

# Elements nested deeper than this add their text to their ancestor instead of becoming nodes.
_MAX_DEPTH = 48


@dataclass(eq=False)
class Node:
    """A container, or consecutive text blocks if the tag is ``TEXT_TAG``. ``names`` holds its attribute words."""

    tag: str
    names: frozenset[str] = frozenset()
    depth: int = 0
    children: list[Node] = field(default_factory=list)
    blocks: list[str] = field(default_factory=list)
    link_characters: int = 0

    @property
    def label(self) -> tuple[str, frozenset[str]]:
        return self.tag, self.names

    @property
    def is_marked_as_furniture(self) -> bool:
        return self.tag in BOILERPLATE_TAGS or not BOILERPLATE_KEYWORDS.isdisjoint(
            self.names
        )

    def walk(self) -> Iterator[Node]:
        yield self
        for child in self.children:
            yield from child.walk()

    def characters(self) -> int:
        return sum(len(block) for node in self.walk() for block in node.blocks)


def parse_html(html: str | None) -> Node:
    """Parse possibly malformed HTML, inferring missing end tags and ignoring unmatched ones."""
    builder = _TreeBuilder()
    # Replace oversized character references: they are invalid and can exceed Python's int conversion limit.
    builder.feed(re.sub(r"&#\d{20,};?", "\ufffd", html or ""))
    builder.close()
    builder.end_block()
    for node in builder.root.walk():
        if _is_data_table(node):
            blocks = [block for cell in node.walk() for block in cell.blocks]
            node.children = [
                Node(
                    TEXT_TAG,
                    blocks=blocks,
                    link_characters=sum(c.link_characters for c in node.walk()),
                )
            ]
    return builder.root


def _is_data_table(node: Node) -> bool:
    """Return whether the node is a table of plain text cells, rather than a layout table with nested structure."""
    return node.tag == "table" and all(
        descendant.tag in ("tr", "td", TEXT_TAG)
        and (
            descendant.tag != "td"
            or sum(len(child.blocks) for child in descendant.children) <= 1
        )
        for row in node.children
        for descendant in row.walk()
    )


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.root = Node("html")
        # Stack of open elements as (tag, node receiving the text). The node is None for hidden content.
        self._open: list[tuple[str, Node | None]] = [("", self.root)]
        self._open_counts: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_characters = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        is_block = tag in TEXT_BLOCK_TAGS or tag in CONTAINER_TAGS or tag == "hr"
        if is_block:
            self._close("p")
            while self._open[-1][0] in IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._open[-1][0])
            self.end_block()
        elif tag == "a":
            self._close(tag)
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return

        attributes = dict(attrs)
        container = self._open[-1][1]
        if tag in NON_CONTENT_TAGS or _is_hidden(attributes):
            container = None
        elif container and container.depth < _MAX_DEPTH:
            node = Node(
                tag, _extract_attribute_words(tag, attributes), container.depth + 1
            )
            is_boilerplate = (
                node.is_marked_as_furniture and not self._open_counts["pre"]
            )
            if tag in CONTAINER_TAGS or is_block and node.names or is_boilerplate:
                self.end_block()
                container.children.append(node)
                container = node
        self._open.append((tag, container))
        self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in TEXT_BLOCK_TAGS or tag in CONTAINER_TAGS:
            self.end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if self._open[-1][1]:
            self._pieces.append(data)
            self._link_characters += len(data.strip()) if self._open_counts["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...]>`` sections as browsers do; the standard library parser raises on some of them."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        container = self._open[-1][1]
        if not container:
            return
        if block := " ".join("".join(self._pieces).split()):
            if not container.children or container.children[-1].tag != TEXT_TAG:
                container.children.append(Node(TEXT_TAG))
            container.children[-1].blocks.append(block)
            container.children[-1].link_characters += self._link_characters
        self._pieces, self._link_characters = [], 0

    def close(self) -> None:
        super().close()
        while len(self._open) > 1:
            self._close(self._open[-1][0])

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, and all elements inside it."""
        target_count = self._open_counts[tag] - 1
        while 0 <= target_count < self._open_counts[tag]:
            if self._open[-1][1] is not self._open[-2][1]:
                self.end_block()
            self._open_counts[self._open.pop()[0]] -= 1


def _extract_attribute_words(
    tag: str, attributes: dict[str, str | None]
) -> frozenset[str]:
    # Ignore heading and paragraph ids: they are anchors generated from the text and do not indicate a role.
    keys = (
        ("class", "role", "id")
        if tag in CONTAINER_TAGS and tag != "h1"
        else ("class", "role")
    )
    attribute_text = " ".join(filter(None, map(attributes.get, keys)))
    return frozenset(
        word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", attribute_text)
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or "display:none" in (
        attributes.get("style") or ""
    ).replace(" ", "")
