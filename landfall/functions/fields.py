"""Splitting one physical line of a delimited extract into fields.

The grammar, applied left to right with a single-character separator:

* a field starting with '"' runs to the next lone '"' ('""' inside it is one literal quote); if text
  follows that closing quote before the separator, the field is kept exactly as written, quotes included;
  a quote left open runs to the end of the line;
* any other field runs to the next separator, and a '"' inside it is an ordinary character;
* values keep their spaces; an empty value is NULL; a final '\r' belongs to the line end.

A line without any '"' is split at its separators. Other lines are cut with one ``regexp_extract_all``
call. The quoted part uses possessive quantifiers, so a '""' pair can never be re-read as a closing quote
by backtracking. The separator is appended to the line so that every field, the last one included, ends
in a separator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.text import TRIM_CHARACTERS

# A quoted value closed by a lone quote, with nothing after it.
_CLOSED_QUOTED = r'^"(?:[^"]|"")*+"\z'
# A quoted value with a lone closing quote somewhere (possibly followed by more text).
_HAS_CLOSING_QUOTE = r'^"(?:[^"]|"")*+"'


def separator(sep: str) -> str:
    """The separator character that ``sep`` stands for: itself, or a tab for the two characters ``\\t``."""
    if sep == "\\t":
        return "\t"
    if len(sep) != 1:
        raise ValueError(f"the field separator must be one character, got {sep!r}")
    return sep


def separator_pattern(sep: str) -> str:
    """The Java regular expression for the separator itself."""
    s = separator(sep)
    return s if s.isalnum() else "\\" + s


def field_pattern(sep: str) -> str:
    """The Java regular expression whose group 1 is one raw field followed by ``sep``."""
    s = separator_pattern(sep)
    quoted = f'"(?:[^"]|"")*+"[^{s}]*+'
    open_quote = f'"(?s:.*)(?={s}\\z)'
    plain = f"[^{s}]*+"
    return f"({quoted}|{open_quote}|{plain}){s}"


def strip_line_end(line: Column) -> Column:
    """Drop one final carriage return (CRLF files)."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def is_blank_line(line: Column) -> Column:
    """A line made only of characters U+0000..U+0020 (the empty line included) holds no record."""
    return F.ltrim(line, F.lit(TRIM_CHARACTERS)) == F.lit("")


def field_tokens(line: Column, sep: str) -> Column:
    """Array of the raw fields of a line (line end already stripped), quotes still in place."""
    quoted = F.regexp_extract_all(F.concat(line, F.lit(separator(sep))), F.lit(field_pattern(sep)), 1)
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, separator_pattern(sep), -1))


def field_value(token: Column) -> Column:
    """The value of one raw field: quotes removed and '""' unescaped for a cleanly quoted field or a
    quote left open, the text exactly as written otherwise; empty becomes NULL."""
    quote_pair, quote = F.lit('""'), F.lit('"')
    value = (
        F.when(~token.startswith('"'), token)
        .when(token.rlike(_CLOSED_QUOTED),
              F.replace(token.substr(F.lit(2), F.length(token) - 2), quote_pair, quote))
        .when(token.rlike(_HAS_CLOSING_QUOTE), token)
        .otherwise(F.replace(token.substr(F.lit(2), F.length(token)), quote_pair, quote))
    )
    return F.nullif(value, F.lit(""))
