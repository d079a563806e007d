"""The sidecar catalog: schema files turned into ordered, typed column specs.

A sidecar holds one column per line, ``name|type[|format]``. Lines that trim to empty or whose first
character is '#' are skipped (an indented '#' is data). Names are trimmed and keep their case; type names
are trimmed and case-insensitive. Five types are known: string, integer, long, double and date; any other
type loads as string. A date is parsed only when its format token is exactly 'YYYY-MM-DD'; any other token
gives a column that is entirely NULL. A few key columns are always 64-bit integers, whatever their sidecar
says, and need no type field.

Everything here is a DataFrame job over the sidecar table; only ``table_specs`` collects, and it collects
the column specs of the sidecars one run uses, which is schema metadata, not data.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.parse import DATE_FORMAT, DATE_FORMAT_TOKEN
from landfall.functions.text import trim_text
from landfall.sources.landing import InputRoot, matches

log = logging.getLogger(__name__)

# Key columns forced to 64-bit integers, matched case-sensitively on the trimmed name.
DEFAULT_TYPE_OVERRIDES = {
    "I_UNIQ_KPI": "long",
    "I_REGRP_KPI": "long",
    "I_UNIQ_KPI_JURID_M": "long",
    "ID_RP_GA": "long",
    "ID_RP_PERS": "long",
    "ID_RP_EJ": "long",
    "ID_RP_PERS_LG": "long",
}

# The declared types a sidecar may use, and the Spark type of each in a snapshot.
KNOWN_TYPES = ("string", "integer", "long", "double", "date")
OUTPUT_TYPES = {"string": "string", "integer": "bigint", "long": "bigint", "double": "double", "date": "date"}

LINE_SEP = "\n"
FIELD_SEP = "|"


def discover(sidecars: DataFrame) -> DataFrame:
    """One row per sidecar, named after its parent folder; ``is_first`` marks the one a load uses (the
    smallest meta_path in its folder)."""
    folder = Window.partitionBy("root", "source", "table_name")
    return (
        sidecars.select(
            "meta_path",
            "root",
            "source",
            F.element_at(F.split("meta_path", "/"), -2).alias("table_name"),
            "content",
        )
        .withColumn("is_first", F.col("meta_path") == F.min("meta_path").over(folder))
        .select("meta_path", "root", "source", "table_name", "is_first", "content")
    )


def _override_type(name: Column, overrides: dict[str, str]) -> Column:
    if not overrides:
        return F.lit(None).cast("string")
    pairs = [x for k, v in sorted(overrides.items()) for x in (F.lit(k), F.lit(v))]
    return F.try_element_at(F.create_map(*pairs), name)


def column_specs(sidecars: DataFrame, overrides: dict[str, str] | None = None) -> DataFrame:
    """One row per column line of every sidecar.

    Columns: meta_path, root, source, table_name, ordinal (1-based among column lines), line_no (physical
    line, 1-based), name, declared_type (trimmed, lower-cased, NULL if missing), type (resolved, NULL when
    missing), date_format, has_format, overridden, valid (False when the line would abort a load).
    """
    overrides = DEFAULT_TYPE_OVERRIDES if overrides is None else overrides
    numbered = F.transform(
        F.split(F.col("content"), LINE_SEP, -1), lambda line, i: F.struct((i + 1).alias("line_no"), line.alias("text"))
    )
    kept = F.filter(numbered, lambda s: (trim_text(s["text"]) != F.lit("")) & ~s["text"].startswith("#"))
    specs = discover(sidecars).select(
        "meta_path", "root", "source", "table_name", F.posexplode(kept).alias("pos", "spec")
    )
    # Trailing empty fields count as missing, as with a JVM String.split.
    filled = F.nullif(F.regexp_replace(F.col("spec.text"), r"\|+\z", ""), F.lit(""))
    fields = F.split(filled, r"\|", -1)
    name = trim_text(F.get(fields, 0))
    declared = F.lower(trim_text(F.get(fields, 1)))
    fmt = trim_text(F.get(fields, 2))
    forced = _override_type(name, overrides)
    resolved = F.coalesce(forced, F.when(declared.isin(*KNOWN_TYPES), declared).when(declared.isNotNull(), "string"))
    return (
        specs.select(
            "meta_path",
            "root",
            "source",
            "table_name",
            (F.col("pos") + 1).alias("ordinal"),
            F.col("spec.line_no").alias("line_no"),
            name.alias("name"),
            declared.alias("declared_type"),
            resolved.alias("type"),
            fmt.alias("format_token"),
            forced.isNotNull().alias("overridden"),
        )
        .withColumn(
            "date_format",
            F.when((F.col("type") == "date") & (F.col("format_token") == DATE_FORMAT_TOKEN), F.lit(DATE_FORMAT)),
        )
        .withColumn("has_format", F.col("format_token").isNotNull())
        .withColumn(
            "valid",
            F.col("type").isNotNull() & ~((F.col("type") == "date") & ~F.col("has_format")),
        )
    )


def catalog_columns(sidecars: DataFrame, overrides: dict[str, str] | None = None) -> DataFrame:
    return column_specs(sidecars, overrides).select(
        "meta_path", "table_name", "ordinal", "name", "declared_type", "type", "date_format", "valid"
    )


def type_overrides(sidecars: DataFrame, overrides: dict[str, str] | None = None) -> DataFrame:
    """The column lines whose type an override forces, and whether the override changed it."""
    overrides = DEFAULT_TYPE_OVERRIDES if overrides is None else overrides
    return (
        column_specs(sidecars, overrides)
        .filter("overridden")
        .select(
            "meta_path",
            "ordinal",
            "name",
            "declared_type",
            "type",
            (~F.col("declared_type").eqNullSafe(F.col("type"))).alias("changed"),
        )
    )


def validate(sidecars: DataFrame, overrides: dict[str, str] | None = None) -> DataFrame:
    """Problem lines of every sidecar: errors abort a load, warnings flag silently degraded columns.

    One finding per line, the first that applies of: missing_type, missing_date_format (errors),
    unknown_type, unknown_date_format, dot_in_name (warnings).
    """
    s = column_specs(sidecars, overrides)
    issue = (
        F.when(F.col("type").isNull(), "missing_type")
        .when((F.col("type") == "date") & ~F.col("has_format"), "missing_date_format")
        .when(~F.col("overridden") & ~F.col("declared_type").isin(*KNOWN_TYPES), "unknown_type")
        .when((F.col("type") == "date") & F.col("date_format").isNull(), "unknown_date_format")
        .when(F.col("name").contains("."), "dot_in_name")
    )
    return (
        s.select("meta_path", "line_no", issue.alias("issue"))
        .filter(F.col("issue").isNotNull())
        .withColumn(
            "severity",
            F.when(F.col("issue").isin("missing_type", "missing_date_format"), "error").otherwise("warning"),
        )
    )


def output_schema(sidecars: DataFrame, overrides: dict[str, str] | None = None) -> DataFrame:
    """Read and output schema of every loadable sidecar (first in its folder, every line valid)."""
    specs = column_specs(sidecars, overrides)
    first = discover(sidecars).filter("is_first").select("meta_path")
    bad = specs.filter(~F.col("valid")).select("meta_path").distinct()
    types = F.create_map(*[x for k, v in OUTPUT_TYPES.items() for x in (F.lit(k), F.lit(v))])
    return (
        specs.join(first, "meta_path", "left_semi")
        .join(bad, "meta_path", "left_anti")
        .select(
            "meta_path",
            "table_name",
            "ordinal",
            F.col("name").alias("read_name"),
            F.lower("name").alias("output_name"),
            F.try_element_at(types, F.col("type")).alias("output_type"),
        )
    )


def _spec_lists(sidecars: DataFrame, overrides) -> DataFrame:
    """Per sidecar, its ordered list of (name, type, date_format)."""
    return column_specs(sidecars, overrides).groupBy("meta_path").agg(
        F.sort_array(F.collect_list(F.struct("ordinal", "name", "type", "date_format"))).alias("specs")
    ).select(
        "meta_path",
        F.transform("specs", lambda s: F.struct(s["name"], s["type"], s["date_format"])).alias("specs"),
    )


def sidecar_conflicts(sidecars: DataFrame, overrides: dict[str, str] | None = None) -> DataFrame:
    """Folders holding several sidecars: how many, which one a load uses, and whether they differ."""
    lists = _spec_lists(sidecars, overrides)
    found = discover(sidecars).join(lists, "meta_path", "left")
    return (
        found.groupBy("root", "source", "table_name")
        .agg(
            F.count("*").alias("n_sidecars"),
            F.min("meta_path").alias("used"),
            (F.count_distinct(F.coalesce("specs", F.array())) > 1).alias("differ"),
        )
        .filter(F.col("n_sidecars") >= 2)
    )


def schema_drift(sidecars: DataFrame, root: str, overrides: dict[str, str] | None = None) -> DataFrame:
    """For table names present in several sources of ``root``: each position where another source's
    first sidecar differs from the reference one (the first by path overall) in name or resolved type."""
    first = discover(sidecars).filter(F.col("is_first") & (F.col("root") == root))
    multi = first.groupBy("table_name").agg(
        F.count("*").alias("n_sources"), F.min("meta_path").alias("reference_path")
    ).filter("n_sources >= 2")
    specs = column_specs(sidecars, overrides).select("meta_path", "ordinal", "name", "type")
    ref = (
        multi.join(specs, specs.meta_path == multi.reference_path)
        .select("table_name", "ordinal", F.col("name").alias("reference_name"), F.col("type").alias("reference_type"))
    )
    others = (
        first.join(multi, "table_name")
        .filter(F.col("meta_path") != F.col("reference_path"))
        .select("table_name", "source", "meta_path")
    )
    other_specs = others.join(specs, "meta_path").select(
        "table_name", "source", "ordinal", F.col("name").alias("other_name"), F.col("type").alias("other_type")
    )
    # Every (table, other source, ordinal) present on either side.
    ref_per_source = others.select("table_name", "source").join(ref, "table_name")
    both = ref_per_source.join(other_specs, ["table_name", "source", "ordinal"], "full")
    differs = ~F.col("reference_name").eqNullSafe(F.col("other_name")) | ~F.col("reference_type").eqNullSafe(
        F.col("other_type")
    )
    return both.filter(differs).select(
        "table_name", "source", "ordinal", "reference_name", "reference_type", "other_name", "other_type"
    )


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    type: str
    date_format: str | None
    line_no: int


@dataclass(frozen=True)
class TableSpec:
    """What one load needs to know about a table: its sidecar, its columns and its input folders."""

    table_name: str
    meta_path: str
    columns: tuple[ColumnSpec, ...]
    sources: tuple[str, ...]
    root: str
    source: str | None = None
    differing_sidecars: tuple[str, ...] = field(default=())

    @property
    def n_columns(self) -> int:
        return len(self.columns)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]


class SidecarError(ValueError):
    """A sidecar line that would abort a load; names the file and the physical line."""


@dataclass
class SidecarCatalog:
    """The column specs of every sidecar, collected once: schema metadata that drives the loads."""

    sidecars: list  # rows of (meta_path, root, source, table_name)
    columns: dict  # meta_path -> rows of (ordinal, line_no, name, type, date_format, valid) in order

    @classmethod
    def collect(cls, sidecars: DataFrame, overrides: dict[str, str] | None = None) -> "SidecarCatalog":
        found = discover(sidecars).select("meta_path", "root", "source", "table_name").collect()
        cols: dict[str, list] = {}
        for c in column_specs(sidecars, overrides).select(
            "meta_path", "ordinal", "line_no", "name", "type", "date_format", "valid"
        ).collect():
            cols.setdefault(c.meta_path, []).append(c)
        for v in cols.values():
            v.sort(key=lambda c: c.ordinal)
        return cls(sorted(found, key=lambda r: r.meta_path.encode("utf-8")), cols)

    def spec_list(self, meta_path: str) -> tuple:
        return tuple((c.name, c.type, c.date_format) for c in self.columns.get(meta_path, []))


def table_specs(
    cat: SidecarCatalog,
    input_root: InputRoot,
    tables: list[str] | None = None,
    check: bool = True,
) -> list[TableSpec]:
    """The tables a run over ``input_root`` loads, in ascending path of the sidecar each one uses.

    ``tables`` are names or patterns; a table that several of them match is loaded once.

    With a wildcard root a table name found in several sources is one table, described by its first
    sidecar by full path and read from every source's folder of that name. With ``check`` any error line
    in a used sidecar raises SidecarError before anything is loaded.
    """
    used_paths: dict[str, str] = {}
    sources: dict[str, set[str]] = {}
    spec_lists: dict[str, set] = {}
    for r in cat.sidecars:
        if not input_root.holds(r.root, r.source):
            continue
        if tables is not None and not any(matches(r.table_name, wanted) for wanted in tables):
            continue
        used_paths.setdefault(r.table_name, r.meta_path)
        sources.setdefault(r.table_name, set()).add(r.source)
        spec_lists.setdefault(r.table_name, set()).add(cat.spec_list(r.meta_path))
    result = []
    for table, path in sorted(used_paths.items(), key=lambda kv: kv[1].encode("utf-8")):
        cols = cat.columns.get(path, [])
        if check:
            for c in cols:
                if not c.valid:
                    what = "no type field" if c.type is None else "a date with no format field"
                    raise SidecarError(f"{path}, line {c.line_no}: column {c.name!r} has {what}")
        differing = len(spec_lists[table]) > 1
        if differing:
            log.warning("table %s has several differing sidecars; using %s", table, path)
        result.append(
            TableSpec(
                table_name=table,
                meta_path=path,
                columns=tuple(ColumnSpec(c.name, c.type, c.date_format, c.line_no) for c in cols),
                sources=tuple(sorted(sources[table])),
                root=input_root.root,
                source=input_root.source,
                differing_sidecars=(path,) if differing else (),
            )
        )
    return result
