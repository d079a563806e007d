"""Hospital stays in time: which one an act belongs to, which overlap, and how many beds they fill.

Patients and establishments with very many rows are common, so every comparison is cut by time as well as by key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Stands for all patients who are not known.
UNKNOWN_PATIENT = 0


def known(patient: Column) -> Column:
    return patient.isNotNull() & (patient != UNKNOWN_PATIENT)


def act_stays(acts: DataFrame, stays: DataFrame) -> DataFrame:
    """Every act with the patient's latest stay that began on or before it.

    ``acts`` has ``line_id``, ``id_rp_pers`` and ``date_acte``; ``stays`` has ``id_rp_pers``, ``date_entree`` and
    ``num_sejour``. Of stays that began on one day the smallest number counts, a missing one last. Acts without such a
    stay, without a date or of unknown patients keep nulls.

    Both sides are first reduced to one row for each patient and day. So what meets in one task is bounded by the
    number of days, however many acts a patient has.
    """
    key = ["id_rp_pers", "day"]
    usable = known(F.col("id_rp_pers")) & F.col("day").isNotNull()
    number = F.struct(F.col("num_sejour").isNull().alias("missing"), "num_sejour")
    starts = stays.withColumn("day", F.col("date_entree")).filter(usable).groupBy(*key).agg(F.min(number).alias("first"))
    started = F.struct(F.col("day").alias("date_entree"), F.col("first.num_sejour").alias("num_sejour"))
    acts = acts.withColumn("day", F.col("date_acte"))
    days = starts.select(*key, started.alias("stay")).unionByName(acts.filter(usable).select(*key).distinct(), allowMissingColumns=True)
    until = W.partitionBy("id_rp_pers").orderBy("day").rangeBetween(W.unboundedPreceding, W.currentRow)
    latest = days.withColumn("latest", F.last("stay", ignorenulls=True).over(until)).groupBy(*key).agg(F.first("latest").alias("latest"))
    return acts.join(latest, key, "left").select("line_id", "id_rp_pers", "date_acte", "latest.date_entree", "latest.num_sejour")


def overlapping_stays(stays: DataFrame) -> DataFrame:
    """Pairs of different stays of one patient that share a night, each once.

    ``stays`` has ``id_rp_pers``, ``num_sejour``, ``date_entree`` and ``date_sortie``; rows with a null in any of them
    and unknown patients are left out. Returns ``id_rp_pers``, ``first_stay``, ``second_stay`` (in order), ``from_day``
    and ``to_day``.

    Two stays overlap if one begins while the other lasts. Each stay is laid into one or two spans of time that are about
    as long as itself; the beginning of every other stay is looked up in the spans of each length. A stay of decades
    with a wrong date thus takes no more rows than one of a week.
    """
    columns = ["id_rp_pers", "num_sejour", "date_entree", "date_sortie"]
    rows = stays.select(*columns).dropna().filter(known(F.col("id_rp_pers")) & (F.col("date_entree") < F.col("date_sortie"))).distinct()
    start, nights = F.unix_date("date_entree"), F.datediff("date_sortie", "date_entree")
    rows = rows.withColumn("level", F.ceil(F.log2(nights)).cast("int"))
    levels = [r.level for r in rows.select("level").distinct().collect()]  # at most one for each power of two

    def span(day: Column, level: Column) -> Column:
        return F.floor(day / F.pow(F.lit(2), level))

    lasting = rows.withColumn("span", F.explode(F.sequence(span(start, F.col("level")), span(start + nights - 1, F.col("level")))))
    begun = rows.drop("level").withColumn("level", F.explode(F.array(*map(F.lit, levels)).cast("array<int>")))
    begun = begun.withColumn("span", span(start, F.col("level")))
    pairs = lasting.alias("a").join(begun.alias("b"), ["id_rp_pers", "level", "span"]).filter(
        "a.num_sejour <> b.num_sejour AND b.date_entree < a.date_sortie AND "
        "(a.date_entree < b.date_entree OR a.date_entree = b.date_entree AND a.num_sejour < b.num_sejour)"
    )
    return pairs.select(
        "id_rp_pers", F.least("a.num_sejour", "b.num_sejour").alias("first_stay"), F.greatest("a.num_sejour", "b.num_sejour").alias("second_stay"),
        F.col("b.date_entree").alias("from_day"), F.least("a.date_sortie", "b.date_sortie").alias("to_day"),
    ).distinct()


def bed_census(stays: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """How many stays occupy a bed of each establishment in the night of every day from ``first_day`` to ``last_day``.

    ``stays`` has ``id_rp_ej``, ``num_sejour``, ``date_entree`` and ``date_sortie``; equal rows count once and rows with
    a null are left out. A stay occupies the nights from its first day to the one before its last. Establishments
    without any are left out. Stays are summed up by the days on which they begin and end, never night by night.
    """
    columns = ["id_rp_ej", "num_sejour", "date_entree", "date_sortie"]
    after = last_day + dt.timedelta(days=1)
    rows = stays.select(*columns).dropna().distinct()
    rows = rows.select("id_rp_ej", F.greatest("date_entree", F.lit(first_day)).alias("start"), F.least("date_sortie", F.lit(after)).alias("end"))
    changes = F.inline(F.array(F.struct(F.col("start").alias("day"), F.lit(1).alias("change")), F.struct(F.col("end").alias("day"), F.lit(-1).alias("change"))))
    changes = rows.filter("start < end").select("id_rp_ej", changes).groupBy("id_rp_ej", "day").agg(F.sum("change").alias("change"))
    days = changes.select("id_rp_ej").distinct().select("id_rp_ej", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day"))
    so_far = W.partitionBy("id_rp_ej").orderBy("day")
    counted = days.join(changes, ["id_rp_ej", "day"], "left").fillna(0, ["change"])
    return counted.select("id_rp_ej", "day", F.sum("change").over(so_far).alias("stays"))
