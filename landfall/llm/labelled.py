"""What text classifiers share: held-out documents, bounded samples to learn from, and scores as a column."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for evaluation: one in five, by a checksum of its id. A null id is."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(True))


def sampled(rows: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` rows, always the same ones for the same ids (column ``doc_id``)."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """``doc_id`` and ``label`` (0 or 1) of documents that are not held out; a document labelled twice counts as 1 if either is."""
    known = labels.select("doc_id", F.col(label_col).cast("int").alias("label")).dropna().filter(~held_out(F.col("doc_id")))
    return known.groupBy("doc_id").agg(F.max("label").alias("label"))


def features_of(docs: DataFrame, chosen: DataFrame, text_col: str, feature: Callable[[str], object], kind: str) -> pa.Table:
    """``feature`` of the text of every chosen document, collected with the other columns of ``chosen``.

    ``chosen`` (with ``doc_id``) is a bounded sample, small enough for every executor and the driver.
    """

    @F.pandas_udf(kind)
    def features(texts: pd.Series) -> pd.Series:
        return texts.fillna("").map(feature)

    texts = docs.select("doc_id", F.col(text_col).alias("text")).join(F.broadcast(chosen), "doc_id")
    return texts.select(*(c for c in chosen.columns if c != "doc_id"), features("text").alias("features")).toArrow()


def score_column(new_scorer: Callable[[], Callable[[str], float]], text: Column) -> Column:
    """Scores of whole texts, a null one counting as empty. ``new_scorer`` is called once for each task."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = new_scorer()
        for texts in batches:
            yield texts.fillna("").map(scorer).astype("float64")

    return score(text)
