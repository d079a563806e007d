"""Loading tables: one table folder end to end, and a batch run over a source.

A table load is a single Spark job: the raw lines of the folder's data files are dealt evenly over the
cluster, since a few large row groups may hold them all and reading is the least of the work. They are cut into
fields, blank and malformed lines are dropped, the named filter runs on the raw fields, cells are
normalized and converted, and the result is written as the run date's snapshot. The counts the run report
and the audits need (physical, blank, malformed and filtered lines, loaded rows, conversion failures per
column) are gathered by ``DataFrame.observe`` during that write, so no second pass over the data is made.

A batch run takes the tables of its input root in ascending path of their sidecar, skips each table whose
run-date snapshot is already committed, loads the others, and writes the run report.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from landfall.operators.clean import failure_metrics, failure_rows, output_name, typed_with_text
from landfall.operators.filters import R3, filter_line_type, known_filter
from landfall.sinks.report import ReportRow, write_report
from landfall.sinks.snapshot import as_date, committed_snapshots, count_rows, snapshot_folder, write_snapshot
from landfall.sources.catalog import SidecarError, TableSpec, table_specs
from landfall.sources.delimited import BLANK, DEFAULT_SEP, MALFORMED, line_status, parse_lines, records
from landfall.sources.landing import InputRoot, Landing, as_instant, file_ranges, lines_of
from landfall.plans.workspace import resolve

log = logging.getLogger(__name__)

SKIP, LOAD = "skip", "load"


def in_folders(spec: TableSpec) -> Column:
    """Whether a file lies in one of the folders that hold the table."""
    return InputRoot(spec.root, spec.source).contains(F.col("root"), F.col("source")) & (F.col("table_name") == spec.table_name)


def table_files(landing: Landing, spec: TableSpec, instant=None) -> DataFrame:
    """The data files a load of ``spec`` reads at ``instant``."""
    return landing.data_files_at(instant).filter(in_folders(spec))


def table_lines(landing: Landing, spec: TableSpec, instant=None, file_columns: list[str] | None = None,
                ranges: list[tuple[int, int]] | None = None) -> DataFrame:
    """Raw lines of the table's data files at ``instant``; ``ranges`` of their ids if known already."""
    return lines_of(landing, table_files(landing, spec, instant), file_columns, ranges)


def run_files(landing: Landing, specs: list[TableSpec], instant=None) -> DataFrame:
    """The data files that a run over ``specs``, tables of one input root, reads at ``instant``."""
    files = landing.data_files_at(instant).filter(F.col("table_name").isin([s.table_name for s in specs]))
    return files.filter(InputRoot(specs[0].root, specs[0].source).contains(F.col("root"), F.col("source"))) if specs else files


@dataclass
class LoadResult:
    table_name: str
    path: str
    lines: int
    blank: int
    malformed: int
    loaded: int
    failures: list[tuple] = field(default_factory=list)

    @property
    def kept(self) -> int:
        return self.lines - self.blank - self.malformed

    @property
    def filtered(self) -> int:
        return self.kept - self.loaded


def clean_table(parsed: DataFrame, spec: TableSpec, filter_name: str | None = None,
                keep: list[str] | None = None) -> DataFrame:
    """Kept records of parsed lines, filtered, normalized and typed, with ``__text_i`` columns."""
    recs = records(parsed, spec.names, keep=keep)
    if filter_name == R3:
        recs = filter_line_type(recs)
    return typed_with_text(recs, spec.columns, keep=keep)


def load_table(
    spark: SparkSession,
    landing: Landing,
    spec: TableSpec,
    output_root: str,
    run_date: str | dt.date | None = None,
    instant=None,
    sep: str = DEFAULT_SEP,
    filter_name: str | None = None,
    ranges: list[tuple[int, int]] | None = None,
) -> LoadResult:
    """Load one table into the snapshot of ``run_date`` (today when None), replacing an uncommitted one.

    ``filter_name`` must already be resolved (see ``known_filter``): 'R3' or None.
    """
    lines = table_lines(landing, spec, instant, ranges=ranges).select("line_id", "line").repartition("line_id")
    parsed = parse_lines(lines, sep)
    status = line_status(spec.n_columns)
    seen = Observation()
    parsed = parsed.observe(
        seen,
        F.count(F.lit(1)).alias("lines"),
        F.count_if(status == BLANK).alias("blank"),
        F.count_if(status == MALFORMED).alias("malformed"),
    )
    typed = clean_table(parsed, spec, filter_name)
    written = Observation()
    typed = typed.observe(written, F.count(F.lit(1)).alias("loaded"), *failure_metrics(spec.columns))
    out = typed.select(*[F.col(f"`{output_name(c)}`") for c in spec.columns])
    path = write_snapshot(out, output_root, spec.table_name, run_date or dt.date.today())
    counts, metrics = seen.get, written.get
    return LoadResult(
        table_name=spec.table_name,
        path=path,
        lines=int(counts.get("lines", 0)),
        blank=int(counts.get("blank", 0)),
        malformed=int(counts.get("malformed", 0)),
        loaded=int(metrics.get("loaded", 0)),
        failures=failure_rows(spec.columns, metrics) if metrics else [],
    )


def raw_line_counts(landing: Landing, specs: list[TableSpec], instant=None) -> dict[str, int]:
    """Physical lines of the data files of several tables, in one aggregation job."""
    if not specs:
        return {}
    lines = lines_of(landing, run_files(landing, specs, instant), ["table_name"])
    counts = {r.table_name: int(r.n) for r in lines.groupBy("table_name").agg(F.count("*").alias("n")).collect()}
    return {s.table_name: counts.get(s.table_name, 0) for s in specs}


@dataclass(frozen=True)
class BatchRequest:
    """One batch invocation. Relative roots resolve under the ``base`` given to ``run_batch``.

    ``input_root`` and ``tables`` may hold patterns (see ``InputRoot``); a name without any is exact.
    """

    input_root: str
    output_root: str
    log_root: str
    run_date: dt.date = field(default_factory=dt.date.today)
    instant: dt.datetime | None = None
    tables: tuple[str, ...] | None = None
    filter_name: str | None = None
    col_sep: str | None = None
    stop_after: int | None = None
    request_id: int | None = None

    @classmethod
    def from_row(cls, row) -> "BatchRequest":
        tables = None if row.tables is None else tuple(t.strip() for t in row.tables.split(",") if t.strip())
        return cls(
            input_root=row.input_root,
            output_root=row.output_root,
            log_root=row.log_root,
            run_date=as_date(row.run_date),
            instant=as_instant(row.requested_at),
            tables=tables,
            filter_name=row.filter_name,
            col_sep=row.col_sep,
            stop_after=None if row.stopped_after is None else int(row.stopped_after),
            request_id=None if row.request_id is None else int(row.request_id),
        )


@dataclass
class BatchResult:
    request: BatchRequest
    finished: bool = False
    error: str | None = None
    decisions: list[tuple[str, str]] = field(default_factory=list)
    loads: dict[str, LoadResult] = field(default_factory=dict)
    report: list[ReportRow] = field(default_factory=list)
    report_path: str | None = None


def run_batch(spark: SparkSession, landing: Landing, request: BatchRequest, base: str | None = None,
              parallel_loads: int = 4) -> BatchResult:
    """Run one batch request; raises SidecarError, before writing anything, on a broken sidecar.

    The loads of a run are independent, so up to ``parallel_loads`` of them are submitted as concurrent
    Spark jobs; a run with ``stop_after`` loads one table after the other.
    """
    result = BatchResult(request)
    input_root = InputRoot.parse(request.input_root)
    landing = landing.reopened(input_root)
    output_root = resolve(base, request.output_root)
    sep = request.col_sep or DEFAULT_SEP
    filter_name = known_filter(request.filter_name)
    tables = None if request.tables is None else list(request.tables)
    specs = table_specs(landing.catalog(input_root), input_root, tables)
    ranges = file_ranges(run_files(landing, specs, request.instant)) if specs else {}
    run_date = as_date(request.run_date)
    committed = committed_snapshots(spark, output_root)
    skipped: list[TableSpec] = []
    to_load: list[TableSpec] = []

    def load(spec: TableSpec) -> LoadResult:
        return load_table(
            spark, landing, spec, output_root, run_date, request.instant, sep, filter_name,
            ranges.get(spec.table_name, []),
        )

    for i, spec in enumerate(specs):
        action = SKIP if run_date in committed.get(spec.table_name, []) else LOAD
        result.decisions.append((spec.table_name, action))
        if request.stop_after is not None and i >= request.stop_after:
            log.warning("run %s stopped after %d tables", request.request_id, request.stop_after)
            return result
        if action == SKIP:
            log.info("table %s already committed for %s: skipped", spec.table_name, request.run_date)
            skipped.append(spec)
        elif request.stop_after is not None or parallel_loads <= 1:
            result.loads[spec.table_name] = load(spec)
        else:
            to_load.append(spec)
    if to_load:
        with ThreadPoolExecutor(max_workers=min(parallel_loads, len(to_load))) as pool:
            for spec, res in zip(to_load, pool.map(load, to_load)):
                result.loads[spec.table_name] = res
    raw = raw_line_counts(landing, skipped, request.instant)
    # After the run, a table's latest snapshot is either the one just loaded or one that stood there before.
    older = {
        name: snapshot_folder(output_root, name, dates[-1])
        for name, dates in committed.items() if name not in result.loads or dates[-1] > run_date
    }
    stored = count_rows(spark, [older[s.table_name] for s in specs if s.table_name in older])
    for spec in specs:
        name, load = spec.table_name, result.loads.get(spec.table_name)
        parquet = stored[older[name]] if name in older else load.loaded
        csv = load.lines if load is not None else raw[name]
        result.report.append(ReportRow(name, parquet, csv))
    result.report_path = write_report(
        spark, result.report, resolve(base, request.log_root), request.run_date, input_root.label
    )
    result.finished = True
    return result


def replay(spark: SparkSession, landing: Landing, requests: DataFrame, base: str | None = None) -> list[BatchResult]:
    """Run every request in ascending request_id; a request with a broken sidecar fails alone."""
    results = []
    for row in sorted(requests.collect(), key=lambda r: r.request_id):
        req = BatchRequest.from_row(row)
        try:
            results.append(run_batch(spark, landing, req, base))
        except SidecarError as e:
            log.error("request %s failed: %s", req.request_id, e)
            results.append(BatchResult(req, finished=False, error=str(e)))
    return results
