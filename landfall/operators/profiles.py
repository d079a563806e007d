"""Small profiles of columns that are kept for each day and add up to the profile of any range of days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.fields import field_value
from landfall.functions.parse import parse_double, parse_long
from landfall.functions.text import normalize_text
from landfall.sources.delimited import KEPT, computed_once

#: Size of the sketches: distinct counts are off by less than 1 % as a rule, ranks by 0.7 %.
DISTINCT_BITS, RANKS_KEPT = 14, 400
#: Values followed by the sketch of frequent ones; a count is off by at most 3.5 / FOLLOWED of all.
FOLLOWED = 4096
#: Share of a column's cells that makes a value frequent, between the 1 % and 2 % that are told apart for certain.
FREQUENT = 0.015

COLUMN = ["root", "source", "table_name", "ordinal"]


def daily_profiles(lines: DataFrame, columns: DataFrame) -> DataFrame:
    """One profile for each ``day``, folder and column of ``lines``: counts and three mergeable sketches.

    ``lines`` are classified lines with ``root`` and ``day``; ``columns`` has the ``type`` of every column of the
    folders. The sketches are built where the lines are read, so a day or folder with very many lines costs no more than
    its sketches when they meet.
    """
    cells = lines.filter(F.col("status") == KEPT).select("day", *COLUMN[:3], F.posexplode("tokens").alias("at", "token"))
    texts = computed_once(cells, ["day", *COLUMN[:3], "at"], text=normalize_text(field_value(F.col("token"))))
    typed = texts.withColumn("ordinal", F.col("at") + 1).join(columns.select(*COLUMN, "type"), COLUMN)
    number = F.when(F.col("type").isin("long", "integer"), parse_long(F.col("text")).cast("double")).when(
        F.col("type") == "double", parse_double(F.col("text"))
    )
    return typed.withColumn("number", F.nanvl(number, F.lit(None).cast("double"))).groupBy("day", *COLUMN).agg(
        F.count("*").alias("rows"), F.count_if(F.col("text").isNull()).alias("nulls"),
        F.hll_sketch_agg("text", DISTINCT_BITS).alias("texts"), F.kll_sketch_agg_double("number", RANKS_KEPT).alias("ranks"),
        F.expr(f"approx_top_k_accumulate(text, {FOLLOWED}) FILTER (WHERE text IS NOT NULL)").alias("top"),
    )


def profile_of(profiles: DataFrame, columns: DataFrame) -> DataFrame:
    """The profiles of many days as one, with a row for every row of ``columns`` (``COLUMN`` and ``column``).

    Returns ``source``, ``table_name``, ``ordinal``, ``column``, ``rows`` and ``nulls`` (exact), ``distinct_values``,
    ``median`` (null if the column has no numbers) and ``frequent`` texts.
    """
    merged = profiles.groupBy(*COLUMN).agg(
        F.sum("rows").alias("rows"), F.sum("nulls").alias("nulls"), F.hll_sketch_estimate(F.hll_union_agg("texts")).cast("double").alias("distinct_values"),
        F.kll_merge_agg_double("ranks", RANKS_KEPT).alias("ranks"),
        F.expr(f"approx_top_k_estimate(approx_top_k_combine(top, {FOLLOWED}), {int(1 / FREQUENT) + 1})").alias("top"),
    )
    often = F.filter("top", lambda t: t["count"] > (F.col("rows") - F.col("nulls")) * FREQUENT)
    median = F.when(F.kll_sketch_get_n_double("ranks") > 0, F.kll_sketch_get_quantile_double("ranks", F.lit(0.5)))
    answers = merged.select(*COLUMN, "rows", "nulls", "distinct_values", median.alias("median"), often["item"].alias("frequent"))
    return columns.select(*COLUMN, "column").join(answers, COLUMN, "left").select(
        "source", "table_name", "ordinal", "column", F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("nulls", F.lit(0)).alias("nulls"),
        F.coalesce("distinct_values", F.lit(0.0)).alias("distinct_values"), "median", F.coalesce("frequent", F.array().cast("array<string>")).alias("frequent"),
    )
