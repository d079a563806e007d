"""A web page as its sequence of text blocks, each with the place among elements that holds it.

Reading takes time and memory in proportion to a page, however deep its elements lie in each other.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Set
from functools import lru_cache
from html import unescape
from typing import NamedTuple
from zlib import crc32

#: Elements whose content is text up to their end tag, none of it shown as text of the page.
RAW = frozenset("script style title textarea noscript iframe noembed noframes xmp".split())
#: Other elements that never show text of their own on the page.
HIDDEN = frozenset("head template object svg canvas audio video datalist".split())
#: What may stand in a head; any other element, or text, ends a head that is still open.
IN_HEAD = frozenset("title meta link base style script noscript template".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: What a formula says again in another notation, which is not shown.
ANNOTATIONS = frozenset("annotation annotation-xml".split())
#: A formula and its parts.
FORMULA = ANNOTATIONS | frozenset(
    "math maction menclose merror mfenced mfrac mglyph mi mlabeledtr mmultiscripts mn mo mover mpadded mphantom"
    " mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none"
    " semantics".split()
)
#: Elements inside a line of text; every other element begins and ends a block.
INLINE = FORMULA | frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
#: An element of the first group ends an open one of its group, unless an element named with it lies between.
ENDED_BY_NEXT = {
    **dict.fromkeys(["li"], ({"li"}, {"ul", "ol", "menu"})),
    **dict.fromkeys(["dt", "dd"], ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(["tr"], ({"tr"}, {"table"})),
    **dict.fromkeys(["td", "th"], ({"td", "th"}, {"tr", "table"})),
    **dict.fromkeys(["option"], ({"option"}, {"select"})),
}
#: A comment, a declaration, a tag (a quote only counts behind an equals sign) or a tag cut off by the page's end.
MARKUP = re.compile(
    r"""<!--(?:.*?-->|.*)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*(?:"[^"]*"|'[^']*')|=)*+)>|<[/a-zA-Z][^>]*\Z""",
    re.DOTALL,
)
NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+))""", re.IGNORECASE)
NAMES = re.compile(r"[a-z]+")
SPACE = re.compile(r"\s+")


#: The bits to which the names of elements are hashed.
MARK_BITS = 256


def mark_bit(name: str) -> int:
    return 1 << crc32(name.encode()) % MARK_BITS


@lru_cache(maxsize=10_000)
def element_marks(tag: str, attributes: str) -> int:
    """The bits of a tag and of the words of its class, id and role."""
    marks = mark_bit(tag)
    for name in NAMES.findall(" ".join(map("".join, NAMED.findall(attributes))).lower()):
        marks |= mark_bit(f".{name}")
    return marks


#: The end of an annotation, or of the formula around one that is not closed.
ANNOTATION_END = {tag: re.compile(rf"</(?:{tag}|math)(?=[\s/>])", re.IGNORECASE) for tag in ANNOTATIONS}


@lru_cache(maxsize=100)
def end_tag(tag: str) -> re.Pattern:
    return re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE)


class Place(NamedTuple):
    """Where a block stands: the element that holds it, the one around that, and the marks of all elements around it."""

    tag: str
    outer: str
    marks: int


class Block(NamedTuple):
    """``linked``: characters in links."""

    place: Place
    text: str
    linked: int


class BlockReader:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.open: list[tuple[str, Place]] = []
        #: Where in ``open`` the elements of each tag are, and those that are blocks.
        self.at: defaultdict[str, list[int]] = defaultdict(list)
        self.open_blocks: list[int] = []
        self.hidden = 0
        self.text: list[str] = []
        self.linked = 0

    def read(self, html: str) -> list[Block]:
        at = 0
        while markup := MARKUP.search(html, at):
            self.data(html[at : markup.start()])
            at = markup.end()
            if tag := (markup[2] or "").lower():
                if markup[1]:
                    self.end(tag)
                elif tag in RAW:
                    closing = end_tag(tag).search(html, at)
                    at = closing.start() if closing else len(html)
                elif tag in ANNOTATIONS and self.find({"math"}, set()) is not None:
                    if not markup[3].endswith("/") and (closing := ANNOTATION_END[tag].search(html, at)):
                        at = closing.start()
                else:
                    self.start(tag, markup[3])
        self.data(html[at:])
        self.end_block()
        return self.blocks

    def place(self) -> Place:
        return self.open[self.open_blocks[-1]][1] if self.open_blocks else Place("", "", 0)

    def end_block(self) -> None:
        if not self.text:
            return
        text = SPACE.sub(" ", "".join(self.text)).strip()
        if text:
            self.blocks.append(Block(self.place(), text, self.linked))
        self.text, self.linked = [], 0

    def leave(self, at: int) -> None:
        """Close the open elements from place ``at`` on."""
        if self.open_blocks and self.open_blocks[-1] >= at:
            self.end_block()
        for tag, _ in self.open[at:]:
            self.hidden -= tag in HIDDEN
            del self.at[tag][bisect_left(self.at[tag], at) :]
        del self.open_blocks[bisect_left(self.open_blocks, at) :], self.open[at:]

    def find(self, tags: Set[str], barriers: Set[str]) -> int | None:
        """Where the innermost open element of ``tags`` is, unless one of ``barriers`` is open inside it."""
        found, barrier = (max((self.at[t][-1] for t in some if self.at[t]), default=-1) for some in (tags, barriers))
        return found if found > barrier else None

    def end_head(self, barriers: Set[str]) -> None:
        if self.hidden and (head := self.find({"head"}, barriers)) is not None:
            self.leave(head)

    def start(self, tag: str, attributes: str) -> None:
        if tag not in IN_HEAD:
            self.end_head(set() if tag == "body" else {"template"})
        if tag not in INLINE:
            self.end_block()
            if self.open_blocks and self.open[self.open_blocks[-1]][0] == "p":
                self.leave(self.open_blocks[-1])
        if tag in ENDED_BY_NEXT and (before := self.find(*ENDED_BY_NEXT[tag])) is not None:
            self.leave(before)
        if tag in {"br", "mtd"}:
            self.text.append(" ")
        if tag not in VOID:
            around = self.place()
            if tag not in INLINE:
                self.open_blocks.append(len(self.open))
                around = Place(tag, around.tag, around.marks | element_marks(tag, attributes))
            self.at[tag].append(len(self.open))
            self.open.append((tag, around))
            self.hidden += tag in HIDDEN

    def end(self, tag: str) -> None:
        if (at := self.find({tag}, set())) is not None:
            self.leave(at)
        elif tag not in INLINE:
            self.end_block()

    def data(self, text: str) -> None:
        if self.hidden and text.strip():
            self.end_head({"template"})
        if text and not self.hidden:
            text = unescape(text) if "&" in text else text
            self.text.append(text)
            if self.at["a"]:
                self.linked += len(text)


def page_blocks(html: str) -> list[Block]:
    """All text blocks of a page in their order, from whole or broken markup; white space in a block is one space."""
    return BlockReader().read(html)
