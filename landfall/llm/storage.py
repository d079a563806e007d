"""Intermediate results that more than one later step reads, kept where every executor finds them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from landfall.plans.workspace import new_workspace


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a fresh folder of the session's shared storage and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a second run of what came before.
    """
    spark = df.sparkSession
    folder = new_workspace(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
