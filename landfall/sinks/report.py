"""The run report: one ';'-separated text file per run, under ``<log_root>/<run_date>/<label>/``.

The first line is the header, then one line per table sorted by name. Counts are decimal integers and the
loss rate is the shortest plain decimal that reads back to the same double (0.09999999999999998, 0.0).
A later report of the same run date and label replaces the earlier one.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.sinks.snapshot import as_date

REPORT_HEADER = "table name;parquet;csv;line in error;error rate"
REPORT_SCHEMA = "table_name string, parquet bigint, csv bigint, lines_in_error bigint, error_rate double"


@dataclass(frozen=True)
class ReportRow:
    table_name: str
    parquet: int
    csv: int

    @property
    def lines_in_error(self) -> int:
        return self.csv - self.parquet

    @property
    def error_rate(self) -> float:
        """Lost lines as a fraction of raw lines (not a percentage); 0.0 for a table with no lines."""
        return 0.0 if self.csv == 0 else 1 - self.parquet / self.csv

    def as_tuple(self) -> tuple:
        return (self.table_name, self.parquet, self.csv, self.lines_in_error, self.error_rate)


def plain_decimal(x: float) -> str:
    """Shortest round-tripping decimal text of a double, never in exponent notation."""
    text = format(Decimal(repr(float(x))), "f")
    return text if "." in text or not text.lstrip("-").isdigit() else text + ".0"


def report_lines(rows: list[ReportRow]) -> list[str]:
    body = [
        ";".join([r.table_name, str(r.parquet), str(r.csv), str(r.lines_in_error), plain_decimal(r.error_rate)])
        for r in sorted(rows, key=lambda r: r.table_name)
    ]
    return [REPORT_HEADER, *body]


def report_folder(log_root: str, run_date: str | dt.date, label: str) -> str:
    return f"{log_root.rstrip('/')}/{as_date(run_date).isoformat()}/{label}"


def report_frame(spark: SparkSession, rows: list[ReportRow]) -> DataFrame:
    return spark.createDataFrame([r.as_tuple() for r in rows], REPORT_SCHEMA)


def write_report(spark: SparkSession, rows: list[ReportRow], log_root: str, run_date: str | dt.date,
                 label: str) -> str:
    """Write the report as exactly one text file, replacing an earlier one at the same place."""
    path = report_folder(log_root, run_date, label)
    lines = spark.createDataFrame(list(enumerate(report_lines(rows), start=1)), "line_no int, text string")
    (
        lines.coalesce(1)
        .sortWithinPartitions("line_no")
        .select("text")
        .write.mode("overwrite")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        .text(path)
    )
    return path


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a written report, numbered from 1."""
    text = spark.read.option("lineSep", "\n").text(path)
    numbered = text.select(F.monotonically_increasing_id().alias("pos"), F.col("value").alias("text"))
    return numbered.select(F.row_number().over(_order()).cast("int").alias("line_no"), "text")


def _order():
    from pyspark.sql import Window

    return Window.orderBy("pos")
