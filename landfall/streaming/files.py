"""Streaming jobs driven by a log of file arrivals.

The stream is an append-only Parquet log with one row per landed data file (the ``data_files`` columns).
Spark's file source remembers which log files it has read in the query's checkpoint, so each arrival is
processed once even across restarts. A file's lines must be in the landing store before its arrival is logged;
every micro-batch opens the store anew and so sees them. ``foreachBatch`` reads the lines of just the arrived files,
runs the same scan, cleaning and audit transforms as the batch jobs, and writes the result under
``batch_id=<n>`` with overwrite: a micro-batch replayed after a failure replaces its own output instead
of duplicating it. Removing a file later does not retract anything.

Running totals (line counts, conversion failures) are kept as per-batch partial aggregates and summed
when read, so no state grows inside the stream and a very large file never lands in one group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.operators import audits
from landfall.operators.clean import failure_metrics, output_name
from landfall.plans.ingest import clean_table, in_folders
from landfall.sources.catalog import TableSpec
from landfall.sources.delimited import DEFAULT_SEP, line_status, parse_lines
from landfall.sources.landing import Landing, is_data_file, lines_of

ARRIVAL_SCHEMA = (
    "file_id bigint, root string, source string, table_name string, file_name string, period string, "
    "received_at timestamp_ntz, removed_at timestamp_ntz"
)
BATCH_COLUMN = "batch_id"
MAX_FILES_PER_TRIGGER = 1000


def arrivals(spark: SparkSession, log_path: str, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """The arrival log as a stream, read in the order its files were written."""
    return (
        spark.readStream.schema(ARRIVAL_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(log_path)
    )


def run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
        available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Start ``handler`` over the stream; with ``available_now`` it stops once the log is drained."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _write_batch(df: DataFrame, output: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{output.rstrip('/')}/{BATCH_COLUMN}={batch_id}")


def append_handler(output: str):
    """Keeps the rows of a stream as they are."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, output, batch_id)

    return handle


def _data_files(batch: DataFrame, cond=None) -> DataFrame:
    files = batch.filter(is_data_file(F.col("file_name")))
    return files if cond is None else files.filter(cond)


def read_output(spark: SparkSession, output: str) -> DataFrame:
    """Everything the stream appended so far (without the batch column)."""
    return spark.read.parquet(output).drop(BATCH_COLUMN)


def ingest_handler(landing: Landing, spec: TableSpec, output: str, sep: str = DEFAULT_SEP):
    """Typed records of every well-formed line of each arrived file of one table, with its file name."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = lines_of(landing.reopened(), _data_files(batch, in_folders(spec)), ["file_name"])
        typed = clean_table(parse_lines(lines, sep), spec, keep=["file_name"])
        _write_batch(typed.select("file_name", *[F.col(f"`{output_name(c)}`") for c in spec.columns]), output, batch_id)

    return handle


def raw_count_handler(landing: Landing, output: str):
    """Per folder and micro-batch: arrived data files and their physical lines (an empty file counts 0)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = _data_files(batch).select("file_id", "root", "source", "table_name")
        per_file = lines_of(landing.reopened(), files).groupBy("file_id").agg(F.count("*").alias("n"))
        partial = (
            files.join(per_file, "file_id", "left")
            .groupBy("root", "source", "table_name")
            .agg(F.count("*").alias("files"), F.coalesce(F.sum("n"), F.lit(0)).alias("lines"))
        )
        _write_batch(partial, output, batch_id)

    return handle


def raw_count_totals(spark: SparkSession, output: str) -> DataFrame:
    return (
        read_output(spark, output)
        .groupBy("root", "source", "table_name")
        .agg(F.sum("files").cast("bigint").alias("files"), F.sum("lines").cast("bigint").alias("lines"))
    )


def quarantine_handler(landing: Landing, output: str, roots: list[str], sep: str = DEFAULT_SEP,
                       sep_by_source: dict[str, str] | None = None):
    """Malformed lines of each arrived data file of the given roots, checked against its folder's first
    sidecar. Sidecars are read anew in every micro-batch, so folders that appear later are checked too."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        store = landing.reopened()
        folders = audits.folder_table(store, roots)
        files = _data_files(batch).join(
            folders.select("root", "source", "table_name", "n_columns", "names", "date_columns"),
            ["root", "source", "table_name"],
        )
        lines = lines_of(store, files, ["source", "table_name", "file_name", "n_columns", "names", "date_columns"])
        parsed = parse_lines(lines, sep, sep_by_source).withColumn("status", line_status(F.col("n_columns")))
        _write_batch(audits.malformed_lines(parsed), output, batch_id)

    return handle


def failure_count_handler(landing: Landing, spec: TableSpec, output: str, sep: str = DEFAULT_SEP):
    """Per micro-batch, the conversion failure counts of each output column of one table."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = lines_of(landing.reopened(), _data_files(batch, in_folders(spec)))
        typed = clean_table(parse_lines(lines, sep), spec)
        metrics = typed.agg(*failure_metrics(spec.columns))
        cols = []
        for i, c in enumerate(spec.columns):
            cols.append(F.struct(F.lit(output_name(c)).alias("column"), F.lit(c.type).alias("type"),
                                 F.col(f"text_{i}").alias("non_null_text"), F.col(f"fail_{i}").alias("failures")))
        _write_batch(metrics.select(F.inline(F.array(*cols))), output, batch_id)

    return handle


def failure_count_totals(spark: SparkSession, output: str, spec: TableSpec) -> DataFrame:
    order = {output_name(c): i for i, c in enumerate(spec.columns)}
    totals = (
        read_output(spark, output)
        .groupBy("column", "type")
        .agg(F.sum("non_null_text").cast("bigint").alias("non_null_text"),
             F.sum("failures").cast("bigint").alias("failures"))
    )
    return totals.orderBy(F.try_element_at(F.create_map(*[x for k, v in order.items() for x in (F.lit(k), F.lit(v))]), F.col("column")))


__all__ = [
    "ARRIVAL_SCHEMA",
    "append_handler",
    "arrivals",
    "failure_count_handler",
    "failure_count_totals",
    "ingest_handler",
    "quarantine_handler",
    "raw_count_handler",
    "raw_count_totals",
    "read_output",
    "run",
]
