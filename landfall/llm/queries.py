"""The operators applied to whole tables of a store, with the settings used in production.

Every function takes a Spark session and the folder that holds the tables as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.block_labeller import extract_articles
from landfall.llm.exact_dedup import mark_copies
from landfall.llm.labelled import held_out
from landfall.llm.packing import pack_documents
from landfall.llm.phrases import collocations
from landfall.llm.quality import fit_quality, quality
from landfall.llm.ranked_search import rank_documents
from landfall.llm.sentencepiece_bpe import encode_and_decode
from landfall.llm.simhash import near_copies
from landfall.llm.token_files import tokens_through_files
from landfall.llm.top_products import top_products
from landfall.llm.toxicity import fit_toxicity, toxicity
from landfall.llm.url_rules import UrlRule, judge_urls
from landfall.llm.warc import archive_pages

#: Allow and block rules by host and path; the longest rule that fits a url decides.
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
#: From these scores on, a text counts as toxic or as good.
TOXIC_FROM, GOOD_FROM = 0.5, 0.3
#: One row in so many is a search query; vectors are compared as multiples of 1/256.
QUERY_EVERY, NEIGHBOURS, VECTOR_STEPS = 50, 5, 256
WORD_TOKENIZER, WORD_END_ID = "word_bpe_49k.json", 2
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER, BYTE_END_ID = "byte_bpe_50k.json", 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back: what each record holds or which page it refers to."""
    records = archive_pages(table(spark, folder, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences, each with a checksum of its token ids."""
    pieces = pack_documents(table(spark, folder, "documents"), tokenizer_file(WORD_TOKENIZER), WORD_END_ID)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The best neighbours of every fiftieth vector among all others."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * VECTOR_STEPS).cast("double"))
    finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    vectors = table(spark, folder, "embeddings").filter(finite).select("vec_id", steps.alias("vector"))
    return top_products(vectors, F.col("vec_id") % QUERY_EVERY == 0, NEIGHBOURS)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded and decoded again, as digests that tell whether two runs agree."""
    encoded = encode_and_decode(table(spark, folder, "documents"), tokenizer_file(PIECE_MODEL))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from documents that are not held out."""
    docs = table(spark, folder, "documents")
    model = fit_toxicity(docs, table(spark, folder, "labels"))
    return predictions(docs, toxicity(model, F.col("text")), TOXIC_FROM)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, learned from documents that are not held out."""
    docs = table(spark, folder, "documents")
    model = fit_quality(docs, table(spark, folder, "labels"))
    return predictions(docs, quality(model, F.col("text")), GOOD_FROM)


def predictions(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of each document and the group of near copies it belongs to."""
    return near_copies(table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another's text exactly, and which document of each group stays."""
    return mark_copies(table(spark, folder, "documents"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the url rules on every page."""
    return judge_urls(table(spark, folder, "pages"), URL_RULES)


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_articles(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def documents_in_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written to token files and read back: where each begins, with a checksum of its token ids."""
    found = tokens_through_files(table(spark, folder, "documents"), tokenizer_file(BYTE_TOKENIZER), BYTE_END_ID)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def frequent_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of two and three words that hold together best in each language."""
    return collocations(table(spark, folder, "documents"))
