"""Conversions between dates, timestamps and ISO date text.

Timestamps are ``timestamp_ntz`` (no time zone), so midnight is midnight whatever the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def date_to_timestamp(c: Column) -> Column:
    """A date to the timestamp (without time zone) of its midnight; NULL stays NULL."""
    return c.cast("timestamp_ntz")


def timestamp_to_date(c: Column) -> Column:
    """A timestamp to its calendar date, the time dropped; NULL stays NULL."""
    return F.to_date(c)


def iso_string_to_date(c: Column) -> Column:
    """Strict 'yyyy-MM-dd' text to a date. Text that is not a real calendar date in exactly that form
    makes the query fail (under ANSI mode on or off); NULL stays NULL."""
    parsed = F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("not an ISO yyyy-MM-dd date: '"), c, F.lit("'"))).cast("date"),
    ).otherwise(parsed)
