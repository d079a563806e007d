"""Exact deduplication by merging sorted runs of text digests in rounds.

Every document falls into one of many runs by its id. Each run is sorted by digest and reduced to one entry per
distinct text; each round then brings ``FAN_IN`` neighbouring runs together and merges them in one pass over their
sorted entries, keeping the largest document id and the number of copies, until one run is left. The winners travel
back the same way. No key ever gathers more than ``FAN_IN`` rows after the first combine, so a text that fills a third
of the table costs no more than any other. Only digests and ids are moved, never texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.storage import stored

FAN_IN = 16
ROUNDS = 3


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, a short digest that orders the runs and a SHA-256 that verifies it."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("digest"), F.sha2(text, 256).alias("text_sha256")
    )


def merge_runs(items: DataFrame, same: list[str], id_col: str) -> DataFrame:
    """Add to every row of ``items`` the largest id (``keep_id``) and the number (``group_size``) of rows equal in ``same``.

    ``items`` is read more than once, so pass a stored table. Columns ``run`` and ``merged_run`` are used here.
    """

    def wider(run: Column) -> Column:
        return F.floor(run / FAN_IN).cast("int")

    def merged(runs: DataFrame, winner: Column, copies: Column) -> DataFrame:
        """One sorted pass over each run. A winner is a struct, which Spark can only compare in order, not by hashing."""
        return runs.groupBy("run", *same).agg(F.max(winner).alias("winner"), copies.alias("group_size"))

    leaves = items.withColumn("run", F.pmod(F.xxhash64(id_col), F.lit(FAN_IN**ROUNDS)).cast("int"))
    levels = [merged(leaves, F.struct(F.col(id_col).alias("keep_id")), F.count(F.lit(1)))]
    for _ in range(ROUNDS):
        levels.append(merged(levels[-1].withColumn("run", wider(F.col("run"))), F.col("winner"), F.sum("group_size")))

    def hand_down(winners: DataFrame, entries: DataFrame) -> DataFrame:
        above = winners.withColumnsRenamed({"run": "merged_run", "winner": "above"})
        below = entries.select(*same, "run", "winner", wider(F.col("run")).alias("merged_run"))
        both = below.join(above, [*same, "merged_run"])
        return both.select(*same, "run", F.greatest("winner", "above").alias("winner"), "group_size")

    winners = reduce(hand_down, reversed(levels[:-1]), levels[-1]).select(*same, "run", "winner.keep_id", "group_size")
    return leaves.join(winners, [*same, "run"]).drop("run")


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents with identical texts; the one with the largest id stays.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    A null text counts as empty, and all empty texts are copies of each other. A null id is smaller than any
    other. Rows repeated with the same id and text are all counted in ``group_size`` and get equal results.
    An empty table gives an empty result. Other columns of the input are ignored.
    """
    digests = stored(text_digests(docs, id_col, text_col), "text-digests")
    return merge_runs(digests, ["digest", "text_sha256"], "doc_id").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents of ``docs``, all columns, without exact copies: one row for each distinct text.

    The one with the largest id stays; a null text counts as empty, and a null id is smaller than any other.
    """
    marked = mark_copies(docs, id_col, text_col).filter("kept")
    return keep_listed(docs, marked.select("doc_id", "text_sha256"), id_col, text_col)


def keep_listed(docs: DataFrame, listed: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id and text digest ``listed`` names, each pair once, with all their columns."""
    row, wanted = F.struct(*(F.col(f"`{c}`") for c in docs.columns)), listed.select("doc_id", "text_sha256")
    keyed = docs.select(
        row.alias("row"),
        F.col(id_col).alias("doc_id"),
        F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("text_sha256"),
    )
    same = keyed["doc_id"].eqNullSafe(wanted["doc_id"]) & (keyed["text_sha256"] == wanted["text_sha256"])
    return keyed.join(wanted, same, "left_semi").dropDuplicates(["text_sha256", "doc_id"]).select("row.*")
