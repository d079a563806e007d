"""Named jobs over a landing store: each takes (spark, store) plus parameters with working defaults.

``store`` is the folder holding the landing tables (``meta_files``, ``data_files``, ``data_lines``,
``run_requests`` as Parquet). Defaults name the folders, instants and requests each job is usually run
for; every job reads whole tables and lets Spark push the folder and file filters into the scans.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.fields import field_value
from landfall.functions.dates import date_to_timestamp, iso_string_to_date, timestamp_to_date
from landfall.functions.parse import parse_date, parse_double, parse_long
from landfall.functions.text import blank_to_null, normalize_text, trim_text
from landfall.operators import audits, matches, profiles, repair, stays
from landfall.operators.clean import FAILURE_SCHEMA, normalize_columns, output_name, typed_columns
from landfall.operators.filters import R3, filter_line_type, known_filter, line_type_is_x
from landfall.plans.ingest import BatchRequest, clean_table, load_table, run_files, table_lines
from landfall.plans.workspace import new_workspace
from landfall.sinks import fs, snapshot
from landfall.sources import catalog
from landfall.sources.delimited import BLANK, DEFAULT_SEP, KEPT, MALFORMED, col, line_status, parse_lines, records
from landfall.sources.landing import InputRoot, Landing, is_data_file, lines_of

# The folder state most jobs read: every file received and not removed by then.
CURRENT = "2024-07-01 00:00:00"
LANDING = "landing"
# Extracts of this source separate fields with '|'; all others with ';'.
SEP_BY_SOURCE = {"west": "|"}


def landing_store(spark: SparkSession, store: str) -> Landing:
    return Landing.from_store(spark, store)


def request_table(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(f"{store.rstrip('/')}/run_requests.parquet")


def request(spark: SparkSession, store: str, request_id: int) -> BatchRequest:
    rows = request_table(spark, store).filter(F.col("request_id") == request_id).collect()
    if not rows:
        raise KeyError(f"no run request {request_id}")
    return BatchRequest.from_row(rows[0])


def folder_spec(landing: Landing, folder: str) -> catalog.TableSpec:
    """The table spec of one folder 'root/source/table' (or 'root/*/table' for all sources)."""
    base, table = folder.rstrip("/").rsplit("/", 1)
    specs = catalog.table_specs(landing.catalog(InputRoot.parse(base)), InputRoot.parse(base), [table])
    if not specs:
        raise FileNotFoundError(f"no sidecar for folder {folder}")
    return specs[0]


def folder_records(landing: Landing, folder: str, instant=CURRENT, sep: str = DEFAULT_SEP,
                   keep: tuple[str, ...] = ("line_id",)) -> tuple[catalog.TableSpec, DataFrame]:
    """Kept records of a folder as raw strings named as in its sidecar, with the ``keep`` columns."""
    spec = folder_spec(landing, folder)
    extra = [k for k in keep if k not in ("line_id", "file_id", "line_no", "line")]
    parsed = parse_lines(table_lines(landing, spec, instant, extra or None), sep)
    return spec, records(parsed, spec.names, keep=list(keep))


# ---- catalog ---------------------------------------------------------------------------------------

def catalog_discover(spark: SparkSession, store: str) -> DataFrame:
    return catalog.discover(landing_store(spark, store).sidecars)


def catalog_columns(spark: SparkSession, store: str) -> DataFrame:
    return catalog.catalog_columns(landing_store(spark, store).sidecars)


def catalog_type_overrides(spark: SparkSession, store: str) -> DataFrame:
    return catalog.type_overrides(landing_store(spark, store).sidecars)


def output_schema(spark: SparkSession, store: str) -> DataFrame:
    return catalog.output_schema(landing_store(spark, store).sidecars)


def catalog_validate(spark: SparkSession, store: str) -> DataFrame:
    return catalog.validate(landing_store(spark, store).sidecars).select(
        "meta_path", F.col("line_no").cast("int").alias("line_no"), "issue", "severity"
    )


def sidecar_conflicts(spark: SparkSession, store: str) -> DataFrame:
    return catalog.sidecar_conflicts(landing_store(spark, store).sidecars)


def cross_source_schema_drift(spark: SparkSession, store: str, root: str = LANDING) -> DataFrame:
    return catalog.schema_drift(landing_store(spark, store).sidecars, root)


# ---- listing and scans -----------------------------------------------------------------------------

def input_file_listing(spark: SparkSession, store: str, request_id: int = 5134) -> DataFrame:
    """Files present in the input folders of one request at its instant, and whether a load reads them."""
    req = request(spark, store, request_id)
    root = InputRoot.parse(req.input_root)
    files = landing_store(spark, store).files_at(req.instant).filter(root.contains(F.col("root"), F.col("source")))
    return files.select("file_id", "source", "table_name", "file_name", is_data_file(F.col("file_name")).alias("read"))


def csv_scan(spark: SparkSession, store: str, folder: str = "landing/south/vMEDIC", instant=CURRENT,
             sep: str = DEFAULT_SEP) -> DataFrame:
    return folder_records(landing_store(spark, store), folder, instant, sep)[1]


def multi_source_scan(spark: SparkSession, store: str, folder: str = "landing/*/vSEJOUR", instant=CURRENT,
                      sep: str = DEFAULT_SEP) -> DataFrame:
    return folder_records(landing_store(spark, store), folder, instant, sep, keep=("line_id", "source"))[1]


def _landing_classified(spark, store, instant=CURRENT, roots=(LANDING,)):
    landing = landing_store(spark, store)
    folders = audits.folder_table(landing, list(roots))
    return landing, folders, audits.classified(landing, folders, instant, DEFAULT_SEP, SEP_BY_SOURCE)


def csv_drop_malformed(spark: SparkSession, store: str, instant=CURRENT) -> DataFrame:
    _, folders, lines = _landing_classified(spark, store, instant)
    return audits.drop_malformed_counts(lines, folders)


def file_loss_breakdown(spark: SparkSession, store: str, instant=CURRENT) -> DataFrame:
    landing, folders, lines = _landing_classified(spark, store, instant)
    files = landing.data_files_at(instant).join(folders.select("root", "source", "table_name"),
                                                ["root", "source", "table_name"], "left_semi")
    return audits.file_breakdown(lines, files)


def malformed_lines(spark: SparkSession, store: str, instant=CURRENT, output: str | None = None) -> DataFrame:
    """Quarantine malformed lines in a table by source and table beside the snapshots of ``output``; return it."""
    _, _, lines = _landing_classified(spark, store, instant)
    out = f"{output or new_workspace(spark, 'quarantine') + '/out'}/_malformed"
    found = audits.malformed_lines(lines)
    found.write.mode("overwrite").partitionBy("source", "table_name").parquet(out)
    back = spark.read.schema(found.schema).parquet(out)  # else a source named 007 would come back as a number
    return back.select("line_id", "source", "table_name", "file_name", "line_no", "n_fields", "expected", "line")


def header_lines_loaded(spark: SparkSession, store: str, instant=CURRENT) -> DataFrame:
    _, _, lines = _landing_classified(spark, store, instant)
    return audits.header_lines(lines)


def lenient_date_audit(spark: SparkSession, store: str, instant=CURRENT) -> DataFrame:
    _, _, lines = _landing_classified(spark, store, instant)
    return audits.lenient_dates(lines)


def column_type_fit(spark: SparkSession, store: str, instant=CURRENT) -> DataFrame:
    """How many cells of each column would load as each type: shows which sidecar declares a wrong one."""
    landing, folders, lines = _landing_classified(spark, store, instant)
    return audits.type_fit(lines, folders, catalog.column_specs(landing.sidecars))


def resent_lines(spark: SparkSession, store: str, instant=CURRENT) -> DataFrame:
    """Files that repeat lines of earlier files of their folder; a load would keep every copy."""
    return audits.resent_lines(landing_store(spark, store), instant)


def repaired_records(spark: SparkSession, store: str, instant=CURRENT) -> DataFrame:
    """Records of every table folder that a line break inside quotes has split, put together again."""
    landing = landing_store(spark, store)
    lines = audits.folder_lines(landing, audits.folder_table(landing, [LANDING]), instant)
    return repair.repaired_records(lines, DEFAULT_SEP, SEP_BY_SOURCE)


def column_profiles(spark: SparkSession, store: str, first_day: str = "2024-02-10", last_day: str = "2024-04-20", output: str | None = None) -> DataFrame:
    """Profile every column by the day its files came, and answer for the days from first to last from the profiles.

    The profiles are written under ``output``, a folder for each day; removed files count too. Further ranges need
    only ``profiles.profile_of`` over that table.
    """
    landing = landing_store(spark, store)
    folders = audits.folder_table(landing, [LANDING])
    columns = catalog.column_specs(landing.sidecars).join(folders.select("meta_path"), "meta_path", "left_semi").select(
        *profiles.COLUMN[:3], F.col("ordinal").cast("int").alias("ordinal"), F.lower("name").alias("column"), "type"
    )
    files = landing.files.filter(is_data_file(F.col("file_name"))).withColumn("day", F.to_date("received_at"))
    files = files.join(folders.select(*profiles.COLUMN[:3], "n_columns"), profiles.COLUMN[:3])
    parsed = parse_lines(lines_of(landing, files, [*profiles.COLUMN[:3], "day", "n_columns"]), DEFAULT_SEP, SEP_BY_SOURCE)
    daily = profiles.daily_profiles(parsed.withColumn("status", line_status(F.col("n_columns"))), columns)
    kept = output or f"{new_workspace(spark, 'profiles')}/daily"
    daily.write.partitionBy("day").parquet(kept)
    stored = spark.read.schema(daily.schema).parquet(kept)
    return profiles.profile_of(stored.filter(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))), columns)


# ---- stays and acts over all sources ------------------------------------------------------------------

def typed_records(landing: Landing, table_name: str, columns: list[str], instant=CURRENT, root: str = LANDING) -> DataFrame:
    """``columns`` of a table's records in every source of ``root``, each typed by its own folder's sidecar.

    Also returns ``line_id``. A column that a source does not have is null there.
    """
    cat = landing.catalog()
    parts = []
    for source in sorted({r.source for r in cat.sidecars if r.root == root and r.table_name == table_name}):
        (spec,) = catalog.table_specs(cat, InputRoot(root, source), [table_name])
        parsed = parse_lines(table_lines(landing, spec, instant), SEP_BY_SOURCE.get(source, DEFAULT_SEP))
        typed = records(parsed, spec.names, keep=["line_id"]).select("line_id", *typed_columns(spec.columns))
        parts.append(typed.select("line_id", *(F.col(c) if c in typed.columns else F.lit(None).alias(c) for c in columns)))
    if not parts:
        raise FileNotFoundError(f"no source of {root} has a sidecar for {table_name}")
    return reduce(DataFrame.unionByName, parts)


def act_stays(spark: SparkSession, store: str) -> DataFrame:
    """Each billed act with the latest stay of its patient that began on or before it."""
    landing = landing_store(spark, store)
    return stays.act_stays(
        typed_records(landing, "vACTE", ["id_rp_pers", "date_acte"]), typed_records(landing, "vSEJOUR", ["id_rp_pers", "date_entree", "num_sejour"])
    )


def overlapping_stays(spark: SparkSession, store: str) -> DataFrame:
    """Patients who are recorded in two hospital stays at the same time."""
    columns = ["id_rp_pers", "num_sejour", "date_entree", "date_sortie"]
    return stays.overlapping_stays(typed_records(landing_store(spark, store), "vSEJOUR", columns))


def bed_census(spark: SparkSession, store: str, first_day: dt.date = dt.date(2024, 1, 1), last_day: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    """The occupied beds of every establishment, night by night."""
    columns = ["id_rp_ej", "num_sejour", "date_entree", "date_sortie"]
    return stays.bed_census(typed_records(landing_store(spark, store), "vSEJOUR", columns), first_day, last_day)


def establishment_matches(spark: SparkSession, store: str) -> DataFrame:
    """Establishments that are registered under different ids with nearly the same name."""
    rows = typed_records(landing_store(spark, store), "vETAB", ["id_rp_ej", "raison_sociale"])
    return matches.similar_names(rows.select(F.col("id_rp_ej").alias("id"), F.col("raison_sociale").alias("name")))


# ---- filters and cleaning on one folder -------------------------------------------------------------

def filter_line_type_job(spark: SparkSession, store: str, folder: str = "landing/south/vSEJOUR",
                         instant=CURRENT) -> DataFrame:
    _, recs = folder_records(landing_store(spark, store), folder, instant)
    return filter_line_type(recs).select("line_id", F.col("LINE_TYPE").alias("line_type"))


def filter_named_job(spark: SparkSession, store: str, folder: str = "landing/south/vMEDIC", instant=CURRENT,
                     names: tuple[str | None, ...] = (None, "R3", "r3", "R4")) -> DataFrame:
    """The lines each filter keeps, from one scan: every record goes to the names whose filter it passes."""
    _, recs = folder_records(landing_store(spark, store), folder, instant)
    passes = line_type_is_x(F.col("LINE_TYPE"))
    kept_by = [F.when(passes if known_filter(n) == R3 else F.lit(True), F.lit(n or "none")) for n in names]
    return recs.select(F.explode(F.array_compact(F.array(*kept_by))).alias("filter_name"), "line_id")


def normalize_columns_job(spark: SparkSession, store: str, folder: str = "landing/north/vSEJOUR",
                          instant=CURRENT) -> DataFrame:
    spec, recs = folder_records(landing_store(spark, store), folder, instant)
    return normalize_columns(recs, spec.names)


def _one_field(spark, store, field, fn, out_names, folder="landing/north/vSEJOUR", instant=CURRENT,
               normalized=True):
    _, recs = folder_records(landing_store(spark, store), folder, instant)
    raw = col(field)
    src = normalize_text(raw) if normalized else raw
    return recs.select("line_id", src.alias(out_names[0]), fn(src).alias(out_names[1]))


def trim_text_job(spark: SparkSession, store: str) -> DataFrame:
    return _one_field(spark, store, "COMMENTAIRE", trim_text, ("raw", "trimmed"), normalized=False)


def blank_to_null_job(spark: SparkSession, store: str) -> DataFrame:
    return _one_field(spark, store, "MODE_SORTIE", blank_to_null, ("raw", "result"), normalized=False)


def parse_long_job(spark: SparkSession, store: str) -> DataFrame:
    return _one_field(spark, store, "DUREE", parse_long, ("text", "value"))


def parse_double_job(spark: SparkSession, store: str) -> DataFrame:
    return _one_field(spark, store, "TARIF", parse_double, ("text", "value"))


def parse_date_job(spark: SparkSession, store: str) -> DataFrame:
    return _one_field(spark, store, "DATE_ENTREE", parse_date, ("text", "value"))


def typed_projection_job(spark: SparkSession, store: str, folder: str = "landing/north/vETAB",
                         instant=CURRENT) -> DataFrame:
    spec, recs = folder_records(landing_store(spark, store), folder, instant)
    return recs.select("line_id", *typed_columns(spec.columns))


# ---- date conversions --------------------------------------------------------------------------------

def date_to_timestamp_job(spark: SparkSession, store: str, folder: str = "landing/north/vSEJOUR",
                          instant: str = "2024-01-31 06:00:00") -> DataFrame:
    spec, recs = folder_records(landing_store(spark, store), folder, instant)
    typed = recs.select("line_id", *typed_columns(spec.columns))
    return typed.select("line_id", F.col("date_entree").alias("day"), date_to_timestamp(F.col("date_entree")).alias("ts"))


def timestamp_to_date_job(spark: SparkSession, store: str) -> DataFrame:
    files = landing_store(spark, store).files
    return files.select(
        "file_id",
        timestamp_to_date(F.col("received_at")).alias("received_day"),
        timestamp_to_date(F.col("removed_at")).alias("removed_day"),
    )


def iso_string_to_date_job(spark: SparkSession, store: str) -> DataFrame:
    text = F.date_format(F.col("run_date"), "yyyy-MM-dd")
    day = iso_string_to_date(F.col("text"))
    return (
        request_table(spark, store)
        .select("request_id", text.alias("text"))
        .select("request_id", "text", day.alias("day"))
        .select("request_id", "text", "day", date_to_timestamp(F.col("day")).alias("ts"))
    )


# ---- loads -------------------------------------------------------------------------------------------

def ingest_table(spark: SparkSession, store: str, folder: str = "landing/north/vSEJOUR",
                 instant: str = "2024-01-31 06:00:00", run_date: str = "2024-01-31", sep: str = DEFAULT_SEP,
                 output_root: str | None = None) -> DataFrame:
    """Load one folder into its dated snapshot and return the snapshot as written."""
    landing = landing_store(spark, store)
    spec = folder_spec(landing, folder)
    out = output_root or f"{new_workspace(spark, 'ingest')}/out/{spec.source}"
    result = load_table(spark, landing, spec, out, run_date, instant, sep)
    return spark.read.parquet(result.path)


def conversion_failure_counts(spark: SparkSession, store: str, folder: str = "landing/north/vSEJOUR",
                              instant: str = "2024-01-31 06:00:00", run_date: str = "2024-01-31",
                              output_root: str | None = None) -> DataFrame:
    """Per output column, the cells with text and those that failed conversion, counted during the write."""
    landing = landing_store(spark, store)
    spec = folder_spec(landing, folder)
    out = output_root or f"{new_workspace(spark, 'ingest')}/out/{spec.source}"
    result = load_table(spark, landing, spec, out, run_date, instant)
    return spark.createDataFrame(result.failures, FAILURE_SCHEMA)


def line_loss_breakdown(spark: SparkSession, store: str, request_id: int = 5120) -> DataFrame:
    """Per table of one request: physical, blank, malformed, filtered-out and loaded lines, from one scan."""
    landing = landing_store(spark, store)
    req = request(spark, store, request_id)
    root = InputRoot.parse(req.input_root)
    specs = catalog.table_specs(landing.catalog(root), root, None if req.tables is None else list(req.tables))
    filtered = known_filter(req.filter_name) == R3
    for spec in specs:
        if filtered and "LINE_TYPE" not in spec.names:
            raise ValueError(f"filter {R3} needs a LINE_TYPE column; the table has {spec.names}")
    tables = spark.createDataFrame(
        [(s.table_name, s.n_columns, s.names.index("LINE_TYPE") if filtered else None) for s in specs],
        "table_name string, n_columns int, line_type_at int",
    )
    lines = lines_of(landing, run_files(landing, specs, req.instant).join(tables, "table_name"), tables.columns)
    parsed = parse_lines(lines, req.col_sep or DEFAULT_SEP)
    status = line_status(F.col("n_columns"))
    line_type = field_value(F.get(F.col("tokens"), F.col("line_type_at")))
    passes = F.col("line_type_at").isNull() | F.coalesce(line_type_is_x(line_type), F.lit(False))
    counts = {
        "lines": F.count("*"), "blank": F.count_if(status == BLANK), "malformed": F.count_if(status == MALFORMED),
        "filtered": F.count_if((status == KEPT) & ~passes), "loaded": F.count_if((status == KEPT) & passes),
    }
    per_table = parsed.groupBy("table_name").agg(*(c.alias(name) for name, c in counts.items()))
    return tables.select("table_name").join(per_table, "table_name", "left").fillna(0, list(counts))


def snapshot_write_optional(spark: SparkSession, store: str, folder: str = "landing/north/vSEJOUR",
                            instant: str = "2024-01-31 06:00:00", run_date: str = "2024-01-31",
                            output_root: str | None = None) -> DataFrame:
    """Two writes: an absent table (nothing written), then the folder's clean rows."""
    landing = landing_store(spark, store)
    spec = folder_spec(landing, folder)
    out = output_root or f"{new_workspace(spark, 'optional')}/out/opt"
    parsed = parse_lines(table_lines(landing, spec, instant))
    clean = clean_table(parsed, spec).select(*[col(output_name(c)) for c in spec.columns])
    rows = []
    for call, df in ((1, None), (2, clean)):
        snapshot.write_snapshot_optional(df, out, spec.table_name, run_date)
        path = snapshot.snapshot_folder(out, spec.table_name, run_date)
        present = fs.exists(spark, path)
        rows.append((call, present, fs.is_committed(spark, path) if present else False,
                     spark.read.parquet(path).count() if present else None))
    return spark.createDataFrame(rows, "call int, folder_exists boolean, committed boolean, rows bigint")
