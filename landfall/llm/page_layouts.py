"""Made-up web pages in which the role of every text block is known, to train a block labeller.

A page has an article in one of several forms and around it, or inside it, the usual rest: menus, headers, footers,
sidebars, notices, adverts, forms and reader comments. Names of classes are drawn from those in common use, and are
often left out, so that a labeller also learns from the elements, the words and the neighbours of a block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

from landfall.llm.html_blocks import Block, page_blocks

ARTICLES = ("article", "article", "article", "main", "div content", "div post", "div entry", "div story", "div article", "section content", "div main")
MENUS = ("nav", "nav", "div menu", "div nav", "ul menu", "div breadcrumb", "div navigation")
HEADERS = ("header", "header", "div header", "div masthead", "div top")
FOOTERS = ("footer", "footer", "div footer", "div bottom", "div copyright")
ASIDES = ("aside", "aside", "div sidebar", "div related", "div widget", "section related")
NOTICES = ("div cookie", "div notice", "div banner", "div alert", "div consent", "div newsletter", "div popup", "dialog")
ADVERTS = ("div ad", "div ad", "div ads", "div advert", "div sponsored", "div promo", "div advertisement", "aside ad")
COMMENTS = ("section comments", "div comments", "ol comments", "div comment", "div discussion", "div replies")
SHARES = ("div share", "div social", "ul share", "div tags", "div meta")

#: What the parts of an article are, as often as they are drawn.
PARTS = (
    *["p"] * 20, *["heading"] * 8, *["list"] * 4, *["quote"] * 4, *["table"] * 3, "broken", "broken", "terms", "terms",
    "figure", "figure", "div", "div", "address",
)

Piece = tuple[str, list[bool]]


class Writer:
    def __init__(self, random: np.random.Generator, words: Sequence[str]):
        self.random, self.words = random, words

    def chance(self, share: float) -> bool:
        return self.random.random() < share

    def pick(self, some: Sequence[str]) -> str:
        return some[self.random.integers(len(some))]

    def line(self, low: int, high: int, stop: str = ".") -> str:
        """Some words from the pages, as a sentence or, without ``stop``, as a label."""
        length = round(np.exp(self.random.uniform(np.log(low), np.log(high + 0.49))))  # short ones are as usual as long ones
        picked = self.random.integers(len(self.words), size=length)
        text = " ".join(self.words[i] for i in picked).replace("&", "&amp;").replace("<", "&lt;")
        return f"{text}{stop}"

    def within(self, kinds: Sequence[str], inside: Piece) -> Piece:
        tag, *name = self.pick(kinds).split(" ")
        named = f' class="{name[0]}"' if name else ""
        return f"<{tag}{named}>{inside[0]}</{tag}>", inside[1]

    def several(self, low: int, high: int, part: Callable[[], Piece]) -> Piece:
        return self.joined([part() for _ in range(self.random.integers(low, high + 1))])

    def joined(self, pieces: Sequence[Piece]) -> Piece:
        return "".join(html for html, _ in pieces), [label for _, labels in pieces for label in labels]

    def links(self, low: int, high: int) -> Piece:
        html, labels = self.several(low, high, lambda: (f'<li><a href="/">{self.line(1, 3, "")}</a></li>', [False]))
        return f"<ul>{html}</ul>", labels

    def short(self, kinds: Sequence[str]) -> Piece:
        tag = self.pick(["p", "span", "div"])
        return self.within(kinds, (f"<{tag}>{self.line(2, 15, self.pick(['', '.']))}</{tag}>", [False]))

    def form(self) -> Piece:
        return f'<form><label>{self.line(1, 3, "")}</label><p>{self.line(2, 8)}</p><input><button>{self.line(1, 2, "")}</button></form>', [False] * 3

    def heading(self, levels: str, label: bool) -> Piece:
        tag = f"h{self.pick(levels)}"
        return f"<{tag}>{self.line(1, 8, self.pick(['', '.']))}</{tag}>", [label]

    def comments(self) -> Piece:
        def comment() -> Piece:
            name = self.pick(["b", "h4", "h5", "cite", "strong"])
            text = self.pick(["p", "p", "p", "div", "blockquote"])
            inside = f"<{name}>{self.line(1, 2, '')}</{name}>", [False]
            return self.within(("li", "li", "div comment", "article comment"), self.joined([inside, (f"<{text}>{self.line(3, 50)}</{text}>", [False])]))

        return self.within(COMMENTS, self.joined([self.heading("2333456", False), self.several(1, 6, comment)]))

    def listed(self, outer: str, inner: Sequence[str], low: int, high: int, words: int) -> Piece:
        """An element that holds several others in turn, each a block of the article."""
        html = "".join(f"<{tag}>{self.line(1, words, self.pick(['', '.']))}</{tag}>" for _ in range(self.random.integers(low, high + 1)) for tag in inner)
        return f"<{outer}>{html}</{outer}>", [True] * html.count("</")

    def data_table(self) -> Piece:
        columns = int(self.random.integers(1, 5))
        rows = [self.listed("tr", ["th" if n == 0 and self.chance(0.6) else "td"] * columns, 1, 1, 6) for n in range(self.random.integers(1, 7))]
        caption = [(f"<caption>{self.line(1, 12)}</caption>", [True])] if self.chance(0.4) else []
        html, labels = self.joined([*caption, *((row, cells[:columns]) for row, cells in rows)])
        return f"<table>{html}</table>", labels

    def part(self) -> Piece:
        """One part of an article: mostly a paragraph, now and then any other element that articles are written with."""
        kind = self.pick(PARTS)
        if kind == "heading":
            return self.heading("22334456", True)
        if kind == "list":
            return self.listed(self.pick(["ul", "ol"]), ["li"], 1, 5, 20)
        if kind == "terms":
            return self.listed("dl", ["dt", "dd"], 1, 4, 12)
        if kind == "table":
            return self.data_table()
        if kind == "figure":
            return f'<figure><img src="/i.png"><figcaption>{self.line(1, 20)}</figcaption></figure>', [True]
        if kind == "broken":  # neither the bold text nor the paragraph is closed
            return f"<p><b>{self.line(1, 80)}<br>", [True]
        tag = self.pick(["blockquote", "pre"]) if kind == "quote" else kind
        return f"<{tag}>{self.line(1, 120)}</{tag}>", [True]

    def article(self) -> Piece:
        def paragraph() -> Piece:
            return self.within(("section", "div"), self.several(1, 4, self.part)) if self.chance(0.08) else self.part()

        parts = [(f"<h1>{self.line(1, 12, '')}</h1>", [True])] if self.chance(0.85) else []
        parts.append(self.several(1, 12, paragraph))
        if self.chance(0.25):
            parts += [self.short(ADVERTS if self.chance(0.6) else NOTICES), self.several(1, 4, paragraph)]
        if self.chance(0.2):
            parts.append(self.short(SHARES))
        if self.chance(0.15):
            parts.append(self.comments())
        return self.within(ARTICLES, self.joined(parts))

    def page(self) -> Piece:
        def maybe(share: float, part: Callable[[], Piece]) -> list[Piece]:
            return [part()] if self.chance(share) else []

        before = [
            *maybe(0.4, lambda: self.within(HEADERS, self.joined([(f"<h1>{self.line(1, 4, '')}</h1>", [False]), self.links(1, 5)]))),
            *maybe(0.7, lambda: self.within(MENUS, self.links(2, 9))),
            *maybe(0.3, lambda: self.short(NOTICES)),
            *maybe(0.5, lambda: self.short(ADVERTS)),
            *maybe(0.2, self.form),
        ]
        after = [
            *maybe(0.3, self.comments),
            *maybe(0.4, lambda: self.within(ASIDES, self.joined([*maybe(0.5, lambda: self.heading("234", False)), self.links(1, 6), (f"<p>{self.line(3, 30)}</p>", [False])]))),
            *maybe(0.2, self.form),
            *maybe(0.2, lambda: self.short(ADVERTS)),
            *maybe(0.8, lambda: self.within(FOOTERS, (f"<p>{self.line(1, 15)}</p>" if self.chance(0.5) else self.line(1, 15), [False]))),
        ]
        middle = [self.article()] if self.chance(0.95) else []
        return self.joined([*before, *middle, *after])


def made_up_page(random: np.random.Generator, words: Sequence[str]) -> tuple[list[Block], list[bool]]:
    """The blocks of one random page, and for each whether it belongs to the article."""
    html, labels = Writer(random, words).page()
    blocks = page_blocks(f"<html><head><title>x</title></head><body>{html}</body></html>")
    if len(blocks) != len(labels):
        raise AssertionError(f"{len(labels)} blocks written and {len(blocks)} read: {html}")
    return blocks, labels
