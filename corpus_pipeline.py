"""From raw documents to training sequences: filter, remove copies, pack.

Every stage reads the whole output of the one before, which is stored in between, so a failure costs one stage at
most. A stage is a function of the session, the documents left so far and the folder with the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.exact_dedup import drop_copies
from landfall.llm.packing import pack_documents
from landfall.llm.quality import fit_quality, quality
from landfall.llm.queries import GOOD_FROM, TOXIC_FROM, WORD_END_ID, WORD_TOKENIZER, table, tokenizer_file
from landfall.llm.simhash import drop_near_copies
from landfall.llm.storage import stored
from landfall.llm.toxicity import fit_toxicity, toxicity


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return docs.filter(quality(fit_quality(docs, table(spark, folder, "labels")), F.col("text")) >= GOOD_FROM)


def keep_civil(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    return docs.filter(toxicity(fit_toxicity(docs, table(spark, folder, "labels")), F.col("text")) < TOXIC_FROM)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each distinct text."""
    return drop_copies(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each group of near copies."""
    return drop_near_copies(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of training sequences with their token ids."""
    return pack_documents(docs, tokenizer_file(WORD_TOKENIZER), WORD_END_ID)


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_civil),
    ("exact copies", keep_distinct),
    ("near copies", keep_dissimilar),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take all documents of ``folder`` through every stage; returns the packed pieces."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
