"""Named row filters applied to raw records, before any trimming.

Only the name 'R3' (case-sensitive) selects a filter: it keeps the records whose raw LINE_TYPE field is
exactly 'X', so ' X', 'x', 'X ', a tab before X, 'H', empty and NULL are dropped. Any other name keeps
every record and logs a warning; no name keeps every record silently.
"""

from __future__ import annotations

import logging
import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.sources.delimited import col

log = logging.getLogger(__name__)

LINE_TYPE = "LINE_TYPE"
R3 = "R3"


class UnknownFilterWarning(UserWarning):
    """A filter name that selects no filter: every record is kept."""


def line_type_is_x(line_type: Column) -> Column:
    return line_type == F.lit("X")


def filter_line_type(df: DataFrame, column: str = LINE_TYPE) -> DataFrame:
    """Keep the records whose raw line type is exactly 'X'."""
    if column not in df.columns:
        raise ValueError(f"filter {R3} needs a {column} column; the table has {df.columns}")
    return df.filter(line_type_is_x(col(column)))


def known_filter(name: str | None) -> str | None:
    """The filter a name selects (None keeps all rows); warns on a name that selects nothing."""
    if name is None:
        return None
    if name == R3:
        return R3
    log.warning("unknown filter %r: all rows are kept", name)
    warnings.warn(f"unknown filter {name!r}: all rows are kept", UnknownFilterWarning, stacklevel=2)
    return None


def filter_named(df: DataFrame, name: str | None) -> DataFrame:
    """Apply the row filter that ``name`` selects."""
    return filter_line_type(df) if known_filter(name) == R3 else df
