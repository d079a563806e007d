"""Cleaning and typing of scanned records.

Every cell is normalized (trimmed, blank to NULL), then converted by the type its sidecar declares:
string keeps the normalized text; integer and long parse as 64-bit integers; double reads commas as
decimal marks; date parses leniently with the sidecar's format, or is NULL for an unknown format. Output
columns follow sidecar order with lower-case names. A cell that does not parse is NULL; the row stays.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.parse import parse_date, parse_double, parse_long
from landfall.functions.text import normalize_text
from landfall.sources.catalog import OUTPUT_TYPES, ColumnSpec
from landfall.sources.delimited import col


def normalize_columns(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Trim and blank-to-NULL the named string columns (all by default), keeping names and order."""
    names = df.columns if names is None else names
    return df.select(*[normalize_text(col(c)).alias(c) if c in names else col(c) for c in df.columns])


def convert(spec: ColumnSpec, text: Column) -> Column:
    """The typed value of a normalized cell."""
    if spec.type in ("integer", "long"):
        return parse_long(text)
    if spec.type == "double":
        return parse_double(text)
    if spec.type == "date":
        return parse_date(text, spec.date_format)
    return text


def output_name(spec: ColumnSpec) -> str:
    return spec.name.lower()


def typed_columns(specs: list[ColumnSpec] | tuple[ColumnSpec, ...], normalized: bool = False) -> list[Column]:
    """Typed output columns from raw (or already ``normalized``) string columns named as in the sidecar."""
    out = []
    for s in specs:
        text = col(s.name) if normalized else normalize_text(col(s.name))
        out.append(convert(s, text).cast(OUTPUT_TYPES[s.type]).alias(output_name(s)))
    return out


def text_column(i: int) -> str:
    return f"__text_{i}"


def typed_with_text(df: DataFrame, specs, keep: list[str] | None = None) -> DataFrame:
    """Typed columns plus the normalized text behind each (``__text_i``), so that conversion failures
    can be counted in the same pass that writes the typed values."""
    normalized = df.select(
        *[col(k) for k in (keep or [])],
        *[normalize_text(col(s.name)).alias(text_column(i)) for i, s in enumerate(specs)],
    )
    return normalized.select(
        *[col(k) for k in (keep or [])],
        *[F.col(text_column(i)) for i in range(len(specs))],
        *[convert(s, F.col(text_column(i))).cast(OUTPUT_TYPES[s.type]).alias(output_name(s)) for i, s in enumerate(specs)],
    )


def failure_metrics(specs) -> list[Column]:
    """Aggregates over ``typed_with_text`` rows giving, per column, the non-NULL normalized cells and the
    failures among them (text that did not convert). String columns never fail."""
    metrics = []
    for i, s in enumerate(specs):
        text = F.col(text_column(i))
        failed = F.lit(False) if s.type == "string" else text.isNotNull() & col(output_name(s)).isNull()
        metrics.append(F.count(text).alias(f"text_{i}"))
        metrics.append(F.count_if(failed).alias(f"fail_{i}"))
    return metrics


def failure_rows(specs, values: dict) -> list[tuple]:
    """(column, type, non_null_text, failures) rows from the collected ``failure_metrics``."""
    return [
        (output_name(s), s.type, int(values[f"text_{i}"]), int(values[f"fail_{i}"])) for i, s in enumerate(specs)
    ]


FAILURE_SCHEMA = "column string, type string, non_null_text bigint, failures bigint"
