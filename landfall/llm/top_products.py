"""Exact nearest neighbours by inner product, reading sorted lists without random access.

For every component there is a list of all candidates sorted by its value; a query reads each list from the end
that adds most to its score. Every candidate has a lower bound, which counts what is unread at its worst, and rises
with each entry read. Its upper bound counts what is unread like the entries read last. Candidates whose upper bound
lies under the k-th best lower bound can't qualify any more and are left behind. A query stops reading when few are
left, and only for these the final scores are worked out.

Queries and candidates are dealt into blocks of bounded size, and each pair of blocks is one unit of work, so no task
holds more than two blocks at whatever size of the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

QUERY_BLOCK = 4096
#: A block of candidates has at most the first number of rows. Blocks are smaller where this occupies more tasks, but
#: hardly ever under the second.
CANDIDATE_BLOCK, SMALL_BLOCK = 65_536, 4096
#: Queries that are answered in step within a block.
QUERIES_AT_ONCE = 64
#: The share of the lists that is read first; every further step doubles it.
FIRST_DEPTH = 1 / 8
#: Reading stops when at most this share of the candidates can still qualify.
FEW_LEFT = 1 / 20
LARGEST = 2**63 - 1


class Best(NamedTuple):
    """The best candidates of one query, and how many entries of each list it took to find them."""

    query_id: int
    ids: np.ndarray
    scores: np.ndarray
    depth: int


class SortedLists:
    """The candidates of one block, sorted by each component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        by_value = np.argsort(self.vectors, axis=0, kind="stable")
        self.ascending = np.take_along_axis(self.vectors, by_value, axis=0)
        self.place = np.empty(by_value.shape, np.int32)
        np.put_along_axis(self.place, by_value, np.arange(len(ids), dtype=np.int32)[:, None], axis=0)

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[Best]:
        """For each query its ``k`` best candidates; equal scores go to smaller ids."""
        size = len(self.ids)
        # Each component counts twice: a positive weight reads its list from the top, a negative one from the bottom.
        weights = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        worst = np.hstack([self.ascending[0], self.ascending[-1]])
        # Sums are rounded, so bounds this close count as equal.
        rounding = np.abs(queries) @ np.abs(self.ascending[[0, -1]]).max(axis=0) * 2.0**-40
        low = np.repeat((weights @ worst)[:, None], size, axis=1)
        low[self.ids == query_ids[:, None]] = -np.inf
        asking, left, read = np.arange(len(queries)), np.arange(size), 0
        while len(asking):
            depth = min(size, max(k, read * 2, int(size * FIRST_DEPTH)))
            place, vectors = self.place[left], self.vectors[left]
            fresh = np.hstack([(place < size - read) & (place >= size - depth), (place >= read) & (place < depth)])
            low += weights[asking] @ np.where(fresh, np.hstack([vectors, vectors]) - worst, 0).T
            unread = np.hstack([place < size - depth, place >= depth]).astype(float)
            last_read = np.hstack([self.ascending[size - depth], self.ascending[depth - 1]])
            high = low + (weights[asking] * (last_read - worst)) @ unread.T
            needed = np.partition(low, -k, axis=1)[:, -k] if low.shape[1] > k else np.full(len(low), -np.inf)
            can_win = (high >= (needed - 2 * rounding[asking])[:, None]) & (low > -np.inf)
            done = (can_win.sum(axis=1) <= max(4 * k, size * FEW_LEFT)) | (depth == size)
            for at in np.flatnonzero(done):
                query, chosen = asking[at], left[can_win[at]]
                scores = exact_products(self.vectors[chosen], queries[query])
                top = np.argsort([-s for s in scores], kind="stable")[:k]
                yield Best(query_ids[query], self.ids[chosen[top]], scores[top], depth)
            still = can_win[~done].any(axis=0)
            asking, left, low, read = asking[~done], left[still], low[~done][:, still], depth


def exact_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers without rounding; one beyond 64 bits becomes the nearest number that fits."""
    if float(np.abs(vectors).max(initial=0)) * float(np.abs(query).max(initial=0)) * len(query) < 2.0**62:
        return vectors.astype(np.int64) @ query.astype(np.int64)
    whole = [int(x) for x in query]
    sums = [sum(int(x) * y for x, y in zip(v, whole, strict=True)) for v in vectors]
    return np.array([max(-LARGEST - 1, min(LARGEST, s)) for s in sums], np.int64)


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    if vectors.map(len).eq(width).all():
        return np.stack(vectors.to_numpy())
    return np.stack([np.pad(v, (0, width - len(v))) for v in vectors])


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """For every row where ``is_query`` holds, the ``k`` other rows with the highest inner products.

    ``vector_col`` holds arrays of whole numbers as doubles. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; fewer rows where there are fewer candidates. Equal scores are ranked by smaller id. Rows with a null
    id, or a vector that is null or holds a null, a NaN or an infinity, take no part. Shorter vectors are compared as
    if filled up with zeros. Rows that share an id are never neighbours of each other, and a repeated query row
    is answered once. A score beyond 64 bits becomes the nearest number that fits. Other columns are ignored.
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.filter(F.col(id_col).isNotNull() & vector.isNotNull() & finite)
    rows = usable.select(F.col(id_col).alias("id"), vector.alias("vector"), is_query.alias("asks"))
    queries = rows.filter("asks").dropDuplicates(["id"]).select("id", "vector")
    candidates = rows.select("id", "vector")
    partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked, others = queries.count(), candidates.count()
    blocks = max(1, -(-asked // QUERY_BLOCK)), max(1, -(-others // CANDIDATE_BLOCK), min(partitions, others // SMALL_BLOCK))

    def dealt(df: DataFrame, own: int, other: int) -> DataFrame:
        names = ("query_block", "candidate_block") if own == 0 else ("candidate_block", "query_block")
        every = F.explode(F.sequence(F.lit(0), F.lit(blocks[other] - 1)))
        return df.select(F.pmod(F.xxhash64("id"), F.lit(blocks[own])).cast("int").alias(names[0]), every.alias(names[1]), "id", "vector")

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(candidates):
            width = max(queries["vector"].map(len).max(), candidates["vector"].map(len).max(), 1)
            asked, others = matrix(queries["vector"], width), matrix(candidates["vector"], width)
            lists, ids = SortedLists(candidates["id"].to_numpy(), others), queries["id"].to_numpy()
            for first in range(0, len(ids), QUERIES_AT_ONCE):
                some = slice(first, first + QUERIES_AT_ONCE)
                found += [pd.DataFrame({"query_id": b.query_id, "vec_id": b.ids, "score": b.scores}) for b in lists.best(ids[some], asked[some], k)]
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    units, partitions = ["query_block", "candidate_block"], 4 * blocks[0] * blocks[1]
    left, right = (dealt(df, own, 1 - own).repartition(partitions, *units).groupBy(*units) for own, df in enumerate((queries, candidates)))
    best = left.cogroup(right).applyInPandas(search, "query_id long, vec_id long, score long")
    ranked = best.withColumn("rank", F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
