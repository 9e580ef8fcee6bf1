"""Leaf blocks of an HTML page: runs of text between block-level tags, with their ancestors."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Container
from html.parser import HTMLParser
from typing import NamedTuple

# Tags that stay inside a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
# Tags that have no content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Tags whose text is never shown as part of the page.
HIDDEN = frozenset("head iframe noscript object script style svg template title".split())
# Tags that may stand in the head; any other one, or text, ends it even without an end tag.
IN_HEAD = frozenset("base head html link meta noscript script style template title".split())
# Tags that a new one of the group ends, up to the nearest container.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
_NAMES = re.compile(r"[a-z]+")


class Block(NamedTuple):
    """One block: its text, the characters of it inside links, and what its ancestors are called."""

    text: str
    linked: int
    path: tuple[str, ...]


class BlockParser(HTMLParser):
    """Collects the blocks of one page; copes with tags that are left open or closed twice.

    ``known`` limits the ancestor names that blocks carry. The work for a tag
    doesn't grow with the number of open ones.
    """

    def __init__(self, known: Container[str] | None = None) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._known = known
        self._open: list[tuple[str, tuple[str, ...]]] = []  # each tag with the names on the path down to it
        self._places: dict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._linked = self._hidden = 0

    def _flush(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            self.blocks.append(Block(text, self._linked, self._open[-1][1] if self._open else ()))
        self._parts, self._linked = [], 0

    def _close_from(self, place: int) -> None:
        if any(tag not in INLINE for tag, _ in self._open[place:]):
            self._flush()
        for tag, _ in self._open[place:]:
            self._places[tag].pop()
            self._hidden -= tag in HIDDEN
        del self._open[place:]

    def _nearest(self, tags: set[str]) -> int:
        return max((self._places[tag][-1] for tag in tags if self._places[tag]), default=-1)

    def _close_nearest(self, tags: set[str], within: set[str]) -> None:
        place = self._nearest(tags)
        if place > self._nearest(within):
            self._close_from(place)

    def _end_head(self) -> None:
        if self._open and self._open[-1][0] == "head":
            self._close_from(len(self._open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self._close_nearest({"head"}, set())
        elif tag not in IN_HEAD:
            self._end_head()
        if tag not in INLINE:
            self._flush()
            self._close_nearest(*ENDS.get(tag, ({"p"}, {"article", "aside", "body", "div", "footer", "li", "section", "td"})))
        if tag == "br":
            self._parts.append("\n")
        if tag in VOID:
            return
        words = " ".join(value for name, value in attrs if name in ("class", "id", "role") and value)
        path = self._open[-1][1] if self._open else ()
        names = dict.fromkeys((f"<{tag}>", *_NAMES.findall(words.lower())))
        new = tuple(name for name in names if name not in path and (self._known is None or name in self._known))
        self._places[tag].append(len(self._open))
        self._open.append((tag, path + new if new else path))
        self._hidden += tag in HIDDEN

    def handle_endtag(self, tag: str) -> None:
        if self._places[tag]:
            self._close_from(self._places[tag][-1])

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if not self._hidden:
            self._parts.append(data)
            self._linked += len(data) if self._places["a"] else 0


def page_blocks(html: str, known: Container[str] | None = None) -> list[Block]:
    """The blocks of a page in page order, character references decoded and white space made single spaces."""
    parser = BlockParser(known)
    parser.feed(html)
    parser.close()
    parser._flush()
    return parser.blocks
