"""Dated Parquet snapshots: ``<output_root>/<table>/<yyyy-MM-dd>``, committed when ``_SUCCESS`` exists.

A write replaces the folder of its run date only; other dates and any stray folders stay as they are.
Spark's committer writes the marker last, so a folder without it is a partial write and never read.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.sinks import fs

DATE_FOLDER = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def snapshot_folder(output_root: str, table_name: str, run_date: str | dt.date) -> str:
    return f"{output_root.rstrip('/')}/{table_name}/{as_date(run_date).isoformat()}"


def folder_date(name: str) -> dt.date | None:
    """The date a folder name stands for, when it is a real calendar date written exactly yyyy-MM-dd."""
    if not DATE_FOLDER.fullmatch(name):
        return None
    try:
        return dt.date.fromisoformat(name)
    except ValueError:
        return None


def write_snapshot(df: DataFrame, output_root: str, table_name: str, run_date: str | dt.date) -> str:
    """Write ``df`` as the snapshot of ``run_date``, replacing only that date's folder."""
    path = snapshot_folder(output_root, table_name, run_date)
    df.write.mode("overwrite").parquet(path)
    return path


def write_snapshot_optional(df: DataFrame | None, output_root: str, table_name: str,
                            run_date: str | dt.date) -> str | None:
    """As ``write_snapshot``, but an absent table (None, not an empty one) writes nothing."""
    if df is None:
        return None
    return write_snapshot(df, output_root, table_name, run_date)


def committed_snapshots(spark: SparkSession, output_root: str, table_name: str = "*") -> dict[str, list[dt.date]]:
    """For each table under ``output_root``, the dates of its committed, validly named folders, ascending."""
    found: dict[str, list[dt.date]] = {}
    for table, name in fs.committed_folders(spark, output_root, table_name):
        if (day := folder_date(name)) is not None:
            found.setdefault(table, []).append(day)
    return found


def committed_dates(spark: SparkSession, output_root: str, table_name: str) -> list[dt.date]:
    """Dates of the committed, validly named snapshot folders of a table, ascending."""
    return committed_snapshots(spark, output_root, table_name).get(table_name, [])


def count_rows(spark: SparkSession, folders: Iterable[str]) -> dict[str, int]:
    """The rows of every given snapshot folder, counted in one job that reads no column."""
    by_name = {fs.qualified(spark, folder): folder for folder in folders}
    if not by_name:
        return {}
    rows = spark.read.option("recursiveFileLookup", True).parquet(*by_name.values())
    # The folder is taken from each file's name once, not for every row.
    files = rows.groupBy(F.col("_metadata.file_path").alias("file")).count()
    parent = F.regexp_replace("file", "/[^/]*$", "").alias("folder")
    counted = {unquote(r.folder): r.rows for r in files.groupBy(parent).agg(F.sum("count").alias("rows")).collect()}
    return {folder: counted.get(name, 0) for name, folder in by_name.items()}


class NoSnapshotError(FileNotFoundError):
    """A table has no committed snapshot to read."""


def latest_date(spark: SparkSession, output_root: str, table_name: str,
                as_of: str | dt.date | None = None) -> dt.date | None:
    """The date of the snapshot current at ``as_of`` (the newest when None)."""
    dates = committed_dates(spark, output_root, table_name)
    if as_of is not None:
        limit = as_date(as_of)
        dates = [d for d in dates if d <= limit]
    return dates[-1] if dates else None


def read_latest(spark: SparkSession, output_root: str, table_name: str,
                as_of: str | dt.date | None = None) -> tuple[dt.date, DataFrame]:
    """The newest committed snapshot of a table (on or before ``as_of`` if given) and its date."""
    d = latest_date(spark, output_root, table_name, as_of)
    if d is None:
        raise NoSnapshotError(f"table {table_name!r} has no committed snapshot under {output_root}")
    return d, spark.read.parquet(snapshot_folder(output_root, table_name, d))
