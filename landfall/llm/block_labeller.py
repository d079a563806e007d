"""Main-text extraction by a recurrent labeller that sees the whole page.

A page is read as a sequence of text blocks. Each block becomes a vector of its hashed tag path, its hashed words
and a few measures; a bidirectional LSTM in numpy reads the sequence both ways and labels every block as part of
the article or not. The network learns from page layouts made up here, filled with words of the pages at hand, in
which the role of each block is known.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.html_blocks import MARK_BITS, Block, Place, mark_bit, page_blocks
from landfall.llm.page_layouts import made_up_page

WORD_SIZE, MEASURES = 32, 5
INPUTS = MARK_BITS + WORD_SIZE + MEASURES
HIDDEN_SIZE = 16
LAYOUTS, EPOCHS, BATCH, RATE = 1500, 6, 50, 0.01
#: Pages that are taken up together, blocks (with filling) read in step, and blocks of the longest stretch read at once.
PAGES_AT_ONCE, BLOCKS_AT_ONCE, LONGEST = 256, 8192, 4096
#: The most pages whose words fill the training layouts, and the characters of the longest of them.
SAMPLE_PAGES, LONGEST_SAMPLE = 200, 20_000


def place_vector(place: Place) -> np.ndarray:
    """Hashed marks of the elements around a block and their names; the two innermost ones count again by place."""
    marks = place.marks
    for depth, tag in enumerate((place.tag, place.outer)):
        marks |= mark_bit(f"{depth}:{tag}") if tag else 0
    packed = np.frombuffer(marks.to_bytes(MARK_BITS // 8, "little"), np.uint8)
    return np.unpackbits(packed, bitorder="little").astype(np.float32)


class Vectors:
    """Block vectors, with a memory of the places and words seen before."""

    def __init__(self) -> None:
        self.places: dict[Place, np.ndarray] = {}
        self.words: dict[str, int] = {}

    def of(self, blocks: Sequence[Block]) -> np.ndarray:
        if len(self.places) > 50_000 or len(self.words) > 500_000:
            self.__init__()
        out = np.zeros((len(blocks), INPUTS), np.float32)
        for row, (place, text, linked) in zip(out, blocks, strict=True):
            if place not in self.places:
                self.places[place] = place_vector(place)
            row[:MARK_BITS] = self.places[place]
            words = text.lower().split(" ")
            for word in set(words).difference(self.words):
                self.words[word] = crc32(word.encode("utf-8", "surrogatepass")) % WORD_SIZE
            row[MARK_BITS:-MEASURES] = np.bincount(list(map(self.words.__getitem__, words)), minlength=WORD_SIZE) / len(words)
            ends = text.count(". ") + text.count(", ") + text.endswith(".")
            row[-MEASURES:] = (math.log1p(len(words)) / 4, min(linked / len(text), 1), min(ends / len(words) * 5, 1), text.endswith("."), 1)
        return out


class Network(NamedTuple):
    """Weights for both reading directions, and for the label."""

    inputs: np.ndarray  # direction, input, gate
    state: np.ndarray  # direction, hidden, gate
    label: np.ndarray  # both hidden states and a constant


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def backwards(lengths: np.ndarray, steps: int) -> np.ndarray:
    """For each page the places of its blocks in reverse; the filling behind a shorter page stays where it is."""
    at = np.arange(steps)
    return np.where(at < lengths[:, None], lengths[:, None] - 1 - at, at)


def read_through(x: np.ndarray, inputs: np.ndarray, state: np.ndarray, last: tuple[np.ndarray, ...] | None = None) -> list[tuple[np.ndarray, ...]]:
    """One direction of the LSTM over pages x blocks x inputs: for each step gates, cells and hidden states.

    ``last`` is the last step of the stretch before this one, if the pages do not begin here.
    """
    hidden = cell = np.zeros((len(x), HIDDEN_SIZE), np.float32)
    if last:
        cell, hidden = last[5], last[7]
    fed, steps = x @ inputs, []
    for t in range(x.shape[1]):
        gates = fed[:, t] + hidden @ state
        keep, take, show = np.split(sigmoid(gates[:, : 3 * HIDDEN_SIZE] + np.repeat([1, 0, 0], HIDDEN_SIZE)), 3, axis=1)
        fresh = np.tanh(gates[:, 3 * HIDDEN_SIZE :])
        before, cell = cell, keep * cell + take * fresh
        previous, hidden = hidden, show * np.tanh(cell)
        steps.append((keep, take, show, fresh, before, cell, previous, hidden))
    return steps


def forward(net: Network, x: np.ndarray, lengths: np.ndarray):
    """Label odds of every block, with what the gradient needs."""
    order = backwards(lengths, x.shape[1])[:, :, None]
    views = x, np.take_along_axis(x, order, axis=1)
    runs = [read_through(v, w, u) for v, w, u in zip(views, net.inputs, net.state, strict=True)]
    there, back = (np.stack([s[-1] for s in run], axis=1) for run in runs)
    both = np.concatenate([there, np.take_along_axis(back, order, axis=1), np.ones_like(there[:, :, :1])], axis=2)
    return both @ net.label, both, views, runs, order


def gradient(net: Network, x: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> Network:
    odds, both, views, runs, order = forward(net, x, lengths)
    inside = np.arange(x.shape[1]) < lengths[:, None]
    slope = np.where(inside, sigmoid(odds) - labels, 0).astype(np.float32) / inside.sum()
    to_hidden = slope[:, :, None] * net.label[:-1]
    parts = to_hidden[:, :, :HIDDEN_SIZE], np.take_along_axis(to_hidden[:, :, HIDDEN_SIZE:], order, axis=1)
    inputs, state = np.zeros_like(net.inputs), np.zeros_like(net.state)
    for way, (view, run, part) in enumerate(zip(views, runs, parts, strict=True)):
        d_hidden = d_cell = np.zeros_like(run[0][-1])
        d_fed = np.empty((*x.shape[:2], 4 * HIDDEN_SIZE), np.float32)
        for t in range(x.shape[1] - 1, -1, -1):
            keep, take, show, fresh, before, cell, previous, _ = run[t]
            d_hidden = d_hidden + part[:, t]
            squashed = np.tanh(cell)
            d_cell = d_cell + d_hidden * show * (1 - squashed**2)
            d_gates = np.concatenate(
                [d_cell * before * keep * (1 - keep), d_cell * fresh * take * (1 - take), d_hidden * squashed * show * (1 - show), d_cell * take * (1 - fresh**2)], axis=1
            )
            d_fed[:, t] = d_gates
            state[way] += previous.T @ d_gates
            d_hidden, d_cell = d_gates @ net.state[way].T, d_cell * keep
        inputs[way] = view.reshape(-1, INPUTS).T @ d_fed.reshape(-1, 4 * HIDDEN_SIZE)
    return Network(inputs, state, np.tensordot(slope, both, axes=2))


def padded(pages: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(p) for p in pages])
    x = np.zeros((len(pages), lengths.max(), pages[0].shape[1] if pages[0].ndim > 1 else 1), np.float32)
    for row, page in zip(x, pages, strict=True):
        row[: len(page)] = page.reshape(len(page), -1)
    return x, lengths


def train(pages: Sequence[tuple[Sequence[Block], Sequence[bool]]], seed: int = 1) -> Network:
    """Fit the network to pages whose blocks are labelled, by Adam on the log loss of every block."""
    random, vectors = np.random.default_rng(seed), Vectors()
    examples = [(vectors.of(blocks), np.array(labels, np.float32)) for blocks, labels in pages if blocks]
    shapes = (2, INPUTS, 4 * HIDDEN_SIZE), (2, HIDDEN_SIZE, 4 * HIDDEN_SIZE), (2 * HIDDEN_SIZE + 1,)
    net = Network(*(random.normal(0, 0.1, s).astype(np.float32) for s in shapes))
    mean, spread, step = [np.zeros_like(w) for w in net], [np.zeros_like(w) for w in net], 0
    for _ in range(EPOCHS):
        order = sorted(range(len(examples)), key=lambda i: len(examples[i][0]) + 5 * random.random())
        batches = [order[i : i + BATCH] for i in range(0, len(order), BATCH)]
        for number in random.permutation(len(batches)):
            step += 1
            (x, lengths), (y, _) = (padded([examples[i][part] for i in batches[number]]) for part in (0, 1))
            for i, g in enumerate(gradient(net, x, lengths, y[:, :, 0])):
                mean[i] = 0.9 * mean[i] + 0.1 * g
                spread[i] = 0.99 * spread[i] + 0.01 * g**2
                net[i][...] -= RATE * (mean[i] / (1 - 0.9**step)) / (np.sqrt(spread[i] / (1 - 0.99**step)) + 1e-6)
    return net


def long_page_odds(net: Network, page: np.ndarray) -> np.ndarray:
    """Label odds of one page, read in stretches of ``LONGEST`` blocks; each direction hands its state to the next stretch."""
    odds = np.full(len(page), net.label[-1], float)
    labels = net.label[:HIDDEN_SIZE], net.label[HIDDEN_SIZE:-1]
    for blocks, sums, inputs, state, label in zip((page, page[::-1]), (odds, odds[::-1]), net.inputs, net.state, labels, strict=True):
        last = None
        for at in range(0, len(page), LONGEST):
            steps = read_through(blocks[None, at : at + LONGEST], inputs, state, last)
            last = steps[-1]
            sums[at : at + LONGEST] += np.concatenate([s[-1] for s in steps]) @ label
    return odds


def article_labels(net: Network, pages: Sequence[np.ndarray]) -> list[np.ndarray]:
    """For each page of block vectors, which blocks belong to the article.

    Pages of similar length are read in step. One of more than ``LONGEST`` blocks is read alone, in stretches.
    """
    labels = [long_page_odds(net, page) > 0 if len(page) > LONGEST else np.zeros(len(page), bool) for page in pages]
    step: list[int] = []
    for size, n in [*sorted((len(page), n) for n, page in enumerate(pages) if 0 < len(page) <= LONGEST), (BLOCKS_AT_ONCE, -1)]:
        if step and (len(step) + 1) * size > BLOCKS_AT_ONCE:
            x, lengths = padded([pages[m] for m in step])
            for m, length, odds in zip(step, lengths, forward(net, x, lengths)[0], strict=True):
                labels[m] = odds[:length] > 0
            step = []
        step.append(n)
    return labels


def fit_labeller(pages: DataFrame, html_col: str = "html", id_col: str = "page_id", sample_pages: int = SAMPLE_PAGES) -> Network:
    """Learn from made-up layouts filled with the words of ``sample_pages`` pages or fewer."""
    usable = pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html"))
    ids = usable.select("id").dropna().distinct().orderBy(F.xxhash64("id"), "id").limit(sample_pages)
    some = usable.join(F.broadcast(ids), "id", "left_semi").select("html").filter(F.length("html") <= LONGEST_SAMPLE).orderBy("html")
    words = sorted({w for (html,) in some.collect() for b in page_blocks(html) for w in b.text.split(" ")})
    random = np.random.default_rng(1)
    return train([made_up_page(random, words or ["text"]) for _ in range(LAYOUTS)])


def extract_articles(
    pages: DataFrame, net: Network | None = None, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """The main text of every page: its article blocks in page order, joined by line breaks.

    Returns ``page_id``, ``url`` and ``text``, one row per input row. Character references are decoded and white
    space within a block is one space. A null, empty or textless page has an empty text; repeated rows are treated
    alike; an empty table gives an empty result; other columns are ignored. ``net`` is fitted to the pages if missing.
    """
    net = net or fit_labeller(pages, html_col, id_col)

    @F.pandas_udf("string")
    def article(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vectors = Vectors()
        for htmls in batches:
            texts: list[str] = []
            for first in range(0, len(htmls), PAGES_AT_ONCE):
                blocks = [page_blocks(html) for html in htmls.iloc[first : first + PAGES_AT_ONCE].fillna("")]
                labels = article_labels(net, [vectors.of(b) for b in blocks])
                texts += ["\n".join(b.text for b, kept in zip(page, found, strict=True) if kept) for page, found in zip(blocks, labels, strict=True)]
            yield pd.Series(texts, dtype=object)

    return pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), article(F.col(html_col)).alias("text"))
