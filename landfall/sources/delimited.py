"""The delimited-text scan: raw lines to records of nullable strings, bound by position to a sidecar.

Each physical line is one record (there is no header and no multi-line option, so a header line is data
and a quoted newline splits a record in two). A line is *blank* when it holds only characters
U+0000..U+0020; it is *malformed* when its field count differs from the sidecar's column count; the rest
are *kept*. Classification never depends on which columns a reader later selects, because the field count
is computed from the whole line.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.fields import field_tokens, field_value, is_blank_line, strip_line_end

DEFAULT_SEP = ";"

BLANK, MALFORMED, KEPT = "blank", "malformed", "kept"


def quote_name(name: str) -> str:
    """A column reference that keeps dots and other characters as part of the name."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(quote_name(name))


def tokens_for(text: Column, sep: str = DEFAULT_SEP, source: Column | None = None,
               sep_by_source: dict[str, str] | None = None) -> Column:
    """Raw fields of a line, with one separator, or one per source when ``sep_by_source`` is given."""
    if not sep_by_source:
        return field_tokens(text, sep)
    expr = None
    for src, s in sorted(sep_by_source.items()):
        cond = source == F.lit(src)
        expr = F.when(cond, field_tokens(text, s)) if expr is None else expr.when(cond, field_tokens(text, s))
    return expr.otherwise(field_tokens(text, sep))


def parse_lines(lines: DataFrame, sep: str = DEFAULT_SEP, sep_by_source: dict[str, str] | None = None) -> DataFrame:
    """Add ``blank`` (bool), ``tokens`` (raw fields; NULL for a blank line) and ``n_fields``.

    The fields are cut once per line: the result passes through a one-row generator so that Catalyst
    does not copy the regular expression into later filters and projections.
    """
    text = strip_line_end(F.col("line"))
    blank = is_blank_line(text)
    source = F.col("source") if sep_by_source else None
    tokens = F.when(~blank, tokens_for(text, sep, source, sep_by_source))
    parsed = F.struct(blank.alias("blank"), tokens.alias("tokens"))
    return (
        lines.select("*", F.inline(F.array(parsed)))
        .withColumn("n_fields", F.when(~F.col("blank"), F.size("tokens")).cast("int"))
    )


def computed_once(df: DataFrame, keep: list[str], **exprs: Column) -> DataFrame:
    """Select ``keep`` plus the named expressions, evaluated once per row: they are produced by a
    one-row generator, so later filters cannot re-inline (and re-evaluate) them."""
    packed = F.struct(*[e.alias(n) for n, e in exprs.items()])
    return df.select(*[col(k) for k in keep], F.inline(F.array(packed)))


def line_status(n_columns: Column | int) -> Column:
    """'blank', 'malformed' or 'kept' for a parsed line, given the expected column count."""
    n = F.lit(n_columns) if isinstance(n_columns, int) else n_columns
    return F.when(F.col("blank"), F.lit(BLANK)).when(F.col("n_fields") != n, F.lit(MALFORMED)).otherwise(F.lit(KEPT))


def field_at(i: int) -> Column:
    """The value of field ``i`` (0-based) of parsed line tokens."""
    return field_value(F.get(F.col("tokens"), i))


def field_columns(names: list[str]) -> list[Column]:
    """Column i of a kept record, named as in the sidecar, as a nullable string."""
    return [field_at(i).alias(name) for i, name in enumerate(names)]


def records(parsed: DataFrame, names: list[str], keep: list[str] | None = None) -> DataFrame:
    """Kept records of parsed lines, one string column per sidecar name (plus the ``keep`` columns)."""
    kept = parsed.filter(~F.col("blank") & (F.col("n_fields") == len(names)))
    return kept.select(*(keep or []), *field_columns(names))
