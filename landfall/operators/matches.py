"""Names that are nearly the same, found without comparing every name with every other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Successive characters that make one piece of a name.
PIECE = 3


def comparable(name: Column) -> Column:
    """A name in lower case, each run of spaces and control characters made one space."""
    return F.regexp_replace(F.lower(name), r"[\x00-\x20]+", " ")


def pieces(name: Column) -> Column:
    """The different runs of ``PIECE`` successive characters in a name that is at least so long."""
    starts = F.sequence(F.lit(1), F.char_length(name) - (PIECE - 1))
    return F.array_distinct(F.transform(starts, lambda at: F.substring(name, at, F.lit(PIECE))))


def similar_texts(texts: DataFrame, percent: int = 80) -> DataFrame:
    """Pairs of different texts that share at least ``percent`` of the pieces in either: ``a`` < ``b`` and ``similarity``.

    ``texts`` has a column ``text`` without repeats. Two such texts have one of their rarest pieces in common: if each is
    cut to so many of its rarest pieces that the rest alone could not reach the share, these heads still meet. Only texts
    that meet there, and are of fitting length, are compared in full. So frequent pieces, such as those of 'hospital',
    bring nothing together.
    """
    texts = texts.filter(F.char_length("text") >= PIECE).select("text", pieces(F.col("text")).alias("pieces"))
    single = texts.select("text", F.size("pieces").alias("n"), F.explode("pieces").alias("piece"))
    rarity = single.groupBy("piece").agg(F.count("*").alias("texts"))
    # Whole numbers throughout: a share that is met exactly must not be lost to rounding.
    needed = F.floor((F.col("n") * percent + 99) / 100)
    rarest = W.partitionBy("text").orderBy("texts", "piece")
    heads = single.join(rarity, "piece").withColumn("at", F.row_number().over(rarest)).filter(F.col("at") <= F.col("n") - needed + 1)
    a, b = heads.select("piece", "at", "n", "text").alias("a"), heads.select("piece", "at", "n", "text").alias("b")
    # Of what follows the meeting piece, the shorter rest bounds how much more the two can share.
    at_most = F.least(F.expr("a.n - a.at"), F.expr("b.n - b.at")) + F.least("a.at", "b.at")
    fits = (at_most * (100 + percent) >= F.expr("a.n + b.n") * percent) & F.expr(f"least(a.n, b.n) * 100 >= greatest(a.n, b.n) * {int(percent)}")
    met = a.join(b, "piece").filter(F.expr("a.text < b.text") & fits).select(F.col("a.text").alias("a"), F.col("b.text").alias("b")).distinct()
    first, second = pieces(F.col("a")), pieces(F.col("b"))
    both = F.size(F.array_intersect(first, second))
    shared = met.select("a", "b", both.alias("both"), (F.size(first) + F.size(second) - both).alias("either"))
    return shared.filter(F.col("both") * 100 >= F.col("either") * percent).select("a", "b", (F.col("both") / F.col("either")).alias("similarity"))


def similar_names(named: DataFrame, percent: int = 80) -> DataFrame:
    """Different ids with equal or nearly equal names: ``id_a`` < ``id_b``, their names and the names' ``similarity``.

    ``named`` has ``id`` and ``name``. Names are compared as ``comparable`` writes them. Repeated rows count once; rows
    with a null and names shorter than a piece match nothing. An id with several names may match by each of them.
    """
    named = named.dropna().select("id", comparable(F.col("name")).alias("name")).filter(F.char_length("name") >= PIECE).distinct()
    texts = named.select(F.col("name").alias("text")).distinct()
    near = similar_texts(texts, percent)
    pairs = near.unionByName(near.select(F.col("b").alias("a"), F.col("a").alias("b"), "similarity")).unionByName(
        texts.select(F.col("text").alias("a"), F.col("text").alias("b"), F.lit(1.0).alias("similarity"))
    )
    first = named.select(F.col("id").alias("id_a"), F.col("name").alias("name_a"))
    second = named.select(F.col("id").alias("id_b"), F.col("name").alias("name_b"))
    matches = pairs.join(first, F.col("a") == F.col("name_a")).join(second, (F.col("b") == F.col("name_b")) & (F.col("id_a") < F.col("id_b")))
    return matches.select("id_a", "id_b", "name_a", "name_b", "similarity")
