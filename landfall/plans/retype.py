"""Bringing snapshots to the type of a corrected sidecar, in the folders where they are."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.clean import convert, output_name
from landfall.sinks.snapshot import committed_dates, snapshot_folder, write_snapshot
from landfall.sources.catalog import OUTPUT_TYPES, ColumnSpec
from landfall.sources.delimited import col

#: Holds the text of a retyped column in the safety copies.
BEFORE = "__before"


def retype_snapshots(spark: SparkSession, output_root: str, table_name: str, spec: ColumnSpec, work: str) -> DataFrame:
    """Convert a column that was loaded as text in every committed snapshot of a table, and say what became of it.

    ``spec`` is the column as the corrected sidecar declares it. Rows, their copies, all other columns and the order of
    columns stay. Snapshots that have the new type already are left alone, and so are folders that are no snapshots.
    Returns ``snapshot_date``, ``rows``, ``had_text`` (cells that held something before), ``filled`` (that do now),
    ``smallest`` and ``largest``, read back from the snapshots.

    Each snapshot is first written in its new form under ``work``, and from there into its own folder. If the run is
    stopped in between, the same call with the same ``work`` restores what was half written and goes on. A later
    correction takes a new folder; the old one may go once its call has returned.
    """
    name, wanted = output_name(spec), OUTPUT_TYPES[spec.type]
    committed, copied = set(committed_dates(spark, output_root, table_name)), set(committed_dates(spark, work, table_name))

    def has_new_type(folder: str) -> bool:
        return dict(spark.read.parquet(folder).dtypes)[name] == wanted

    def retyped(day: dt.date) -> tuple:
        folder, copy = (snapshot_folder(root, table_name, day) for root in (output_root, work))
        before = folder, name
        if day in copied or not has_new_type(folder):
            if day not in copied:
                old = spark.read.parquet(folder)
                new = [convert(spec, col(c)).cast(wanted).alias(c) if c == name else col(c) for c in old.columns]
                write_snapshot(old.select(*new, col(name).alias(BEFORE)), work, table_name, day)
            if day not in committed or not has_new_type(folder):
                write_snapshot(spark.read.parquet(copy).drop(BEFORE), output_root, table_name, day)
            before = copy, BEFORE
        had_text = spark.read.parquet(before[0]).agg(F.count(col(before[1]))).first()[0]
        rows, filled, smallest, largest = spark.read.parquet(folder).agg(
            F.count("*"), F.count(col(name)), F.min(col(name)), F.max(col(name))
        ).first()
        return day, rows, had_text, filled, smallest, largest

    schema = f"snapshot_date date, rows bigint, had_text bigint, filled bigint, smallest {wanted}, largest {wanted}"
    return spark.createDataFrame([retyped(day) for day in sorted(committed | copied)], schema)
