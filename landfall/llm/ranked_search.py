"""Ranked search for words: every query's best documents, found in impact lists by their best positions.

For each word asked for, a list holds its documents by falling impact. A query reads its lists from the top; each
document met is looked up in all other lists at once, which marks its places there as seen. How far a list is seen
without a gap bounds what any unseen document can still score in it. These bounds are tighter than those of the
places last read, and reading stops once their sum lies under the k-th best score.

The words of the queries are a stated set, taken in blocks of bounded size. For each block one pass over the documents
notes where these words occur, and a second one searches every stored partition on its own, a bounded number of
documents at a time, whose lists are dropped before the next ones are made.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from landfall.llm.storage import stored
from landfall.llm.word_arrays import byte_table, cut_words

#: All of ASCII but letters and digits lies between terms.
TERM_BYTES = byte_table(c for c in map(chr, range(128)) if not c.isalnum())
TEXTS_AT_ONCE = 1000
#: Documents whose lists are held at once.
DOCS_AT_ONCE = 16_384
#: About so many terms of queries are searched for in one pass.
TERMS_AT_ONCE = 200_000
#: Entries of each list that are read first; every further step reads twice as many.
FIRST_STEP = 16
#: How much of a term's weight a document's length can take away, in hundredths.
LENGTH_SHARE = 90

Hit = tuple[int, bool, int | None]


class Query(NamedTuple):
    item_id: int | None
    terms: np.ndarray
    weights: np.ndarray


class ImpactLists:
    """For every term the documents that hold it, by falling impact, and by number for direct access."""

    def __init__(self, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray):
        by_doc = np.lexsort((docs, terms))
        terms, self.docs, self.impacts = terms[by_doc], docs[by_doc], impacts[by_doc]
        self.ranked = np.lexsort((self.docs, -self.impacts, terms))
        self.rank = np.empty_like(self.ranked)
        self.rank[self.ranked] = np.arange(len(terms))
        self.terms, first = np.unique(terms, return_index=True)
        self.first = np.append(first, len(terms))

    def bounds_of(self, terms: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """For each of ``terms`` that has a list, its place in ``terms`` and where the list begins and ends."""
        at = np.searchsorted(self.terms, terms)
        for n in np.flatnonzero(self.terms[np.minimum(at, len(self.terms) - 1)] == terms) if len(self.terms) else ():
            yield int(n), int(self.first[at[n]]), int(self.first[at[n] + 1])

    def best(self, query: Query, k: int, least: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents (of ``size``) that can be among the ``k`` best with at least ``least`` points, and their scores."""
        lists = [(int(query.weights[n]), first, last) for n, first, last in self.bounds_of(query.terms) if query.weights[n] > 0]
        seen, met = np.zeros(len(self.docs), bool), np.zeros(size, bool)
        best_position = [first for _, first, _ in lists]
        docs, scores, step = np.zeros(0, np.int64), np.zeros(0, np.int64), FIRST_STEP
        while True:
            read = [self.docs[self.ranked[at : min(at + step, last)]] for at, (_, _, last) in zip(best_position, lists, strict=True)]
            fresh = np.unique(np.concatenate(read)) if read else docs[:0]
            fresh = fresh[~met[fresh]]
            met[fresh] = True
            found = np.zeros(len(fresh), np.int64)
            bound = 0
            for n, (weight, first, last) in enumerate(lists):
                place = np.minimum(first + np.searchsorted(self.docs[first:last], fresh), last - 1)
                holds = self.docs[place] == fresh
                found[holds] += weight * self.impacts[place[holds]]
                seen[self.rank[place[holds]]] = True
                unseen = seen[best_position[n] : last]
                best_position[n] += len(unseen) if unseen.all() else int(np.argmin(unseen))
                if best_position[n] < last:
                    bound += weight * int(self.impacts[self.ranked[best_position[n]]])
            docs, scores = np.concatenate([docs, fresh]), np.concatenate([scores, found])
            if len(docs) > k:
                kth = np.partition(scores, -k)[-k]
                docs, scores = docs[scores >= kth], scores[scores >= kth]
                least = max(least, int(kth))
            if bound < max(least, 1):
                return docs[scores >= max(least, 1)], scores[scores >= max(least, 1)]
            step *= 2


def count_terms(texts: pa.Array, terms: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """For every text how many terms it has, which of ``terms`` (by number) and how often each."""
    words = cut_words(texts, TERM_BYTES)
    is_term = pc.not_equal(words.different, "").to_numpy(zero_copy_only=False)
    lengths = np.add.reduceat(is_term[words.codes].astype(np.int64), words.first[:-1])
    number = pc.index_in(words.different, terms).fill_null(-1).to_numpy().astype(np.int64)[words.codes]
    text, asked = np.repeat(np.arange(len(texts)), np.diff(words.first)), number >= 0
    pairs, counts = np.unique(text[asked] * max(len(terms), 1) + number[asked], return_counts=True)
    offsets = pa.array(np.searchsorted(pairs, np.arange(len(texts) + 1) * max(len(terms), 1)), pa.int32())
    return lengths, *(pa.ListArray.from_arrays(offsets, pa.array(v, pa.int64())) for v in (pairs % max(len(terms), 1), counts))


def occurrences(docs: DataFrame, terms: Sequence[str], id_col: str, text_col: str) -> DataFrame:
    """Per document its length in terms, and the asked terms in it with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = pa.array(terms, pa.large_string())
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(at, TEXTS_AT_ONCE)
                lengths, numbers, counts = count_terms(some[1], asked)
                yield pa.RecordBatch.from_arrays([some[0], pa.array(lengths), numbers, counts], ["doc_id", "n", "terms", "counts"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(count, "doc_id long, n long, terms array<long>, counts array<long>").filter("n > 0")


def item_terms(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The different terms of every item: one row for each."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = cut_words(batch[1], TERM_BYTES)
            row = pa.array(np.repeat(np.arange(batch.num_rows), np.diff(words.first)))
            yield pa.RecordBatch.from_arrays([batch[0].take(row), pc.cast(words.different.take(pa.array(words.codes)), pa.string())], ["item_id", "term"])

    rows = items.select(F.col(id_col).cast("long").alias("item_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(cut, "item_id long, term string").filter("term <> ''").distinct()


def search_partitions(found: DataFrame, queries: Sequence[Query], documents: int, all_terms: int, k: int) -> DataFrame:
    """The ``k`` best documents of every partition for every query."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[Hit]] = [[] for _ in queries]

        def search_some(some: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(some).sort_by([("known", "ascending"), ("doc_id", "ascending")]).combine_chunks()
            ids, known = table["doc_id"].to_pylist(), table["known"].to_pylist()
            lengths = table["n"].to_numpy()
            numbers, counts = (table[c].combine_chunks() for c in ("terms", "counts"))
            docs = np.repeat(np.arange(len(ids)), pc.list_value_length(numbers).to_numpy())
            shares = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * documents // max(all_terms, 1)
            counts = counts.flatten().to_numpy()
            lists = ImpactLists(numbers.flatten().to_numpy(), docs, 1_000_000_000 * counts // (1000 * counts + 8 * shares[docs]))
            for n, query in enumerate(queries):
                least = -best[n][-1][0] if len(best[n]) == k else 0
                hits = zip(*lists.best(query, k, least, len(ids)), strict=True)
                best[n] = sorted(best[n] + [(-int(score), known[doc], ids[doc] or 0) for doc, score in hits])[:k]

        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_AT_ONCE):
                waiting.append(batch.slice(at, DOCS_AT_ONCE))
                if sum(b.num_rows for b in waiting) >= DOCS_AT_ONCE:
                    search_some(waiting)
                    waiting = []
        if waiting:
            search_some(waiting)
        rows = [(query.item_id, doc if known else None, -score) for query, hits in zip(queries, best, strict=True) for score, known, doc in hits]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], ["item_id", "doc_id", "score"])

    rows = found.filter(F.size("terms") > 0).withColumn("known", F.col("doc_id").isNotNull())
    return rows.mapInArrow(search, "item_id long, doc_id long, score long")


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """The ``k`` documents that score highest for the terms of each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Terms are runs of letters, digits and characters beyond ASCII; only A-Z are lower-cased. A document scores the
    more the more often it holds an item's terms, the rarer these are and the shorter it is; documents without points
    are left out. Equal scores are ranked by document id, a null id first. Rows that share an item id, a null one too,
    are one item with the terms of all; a repeated document row is a document of its own. Null and empty texts have no
    terms. Without documents or items the result is empty; other columns are ignored. Ids must fit 64-bit integers.
    """
    asked = stored(item_terms(items, item_id_col, item_text_col), "item-terms")
    blocks = max(1, -(-asked.count() // TERMS_AT_ONCE))
    results = []
    for block in range(blocks):
        rows = asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        terms = sorted({r.term for r in rows})
        found = stored(occurrences(docs, terms, id_col, text_col), "term-counts")
        documents, all_terms = found.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
        holding = dict(found.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weights = np.array([term_weight(documents, holding.get(n, 0)) for n in range(len(terms))], np.int64)
        number, by_item = {t: n for n, t in enumerate(terms)}, {}
        for r in rows:
            by_item.setdefault(r.item_id, []).append(number[r.term])
        queries = [Query(i, np.array(sorted(t)), weights[sorted(t)]) for i, t in by_item.items()]
        results.append(search_partitions(found, queries, documents, all_terms, k))
    best: Column = F.row_number().over(W.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    ranked = reduce(DataFrame.union, results).withColumn("rank", best)
    return ranked.filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
