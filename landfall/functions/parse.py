"""Lenient conversions of cleaned text to numbers and dates; a bad cell becomes NULL, never an error.

All three work under ANSI mode on or off: they guard with a regular expression and use ``try_cast`` or
date arithmetic that cannot raise. Text in the usual form is recognised without the expression, which
costs more than the conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integers: optional sign and ASCII digits only; the range check is left to try_cast (overflow -> NULL).
LONG_PATTERN = r"^[+-]?[0-9]+\z"

# Doubles, after every ',' has become '.': the forms the JVM's Double.parseDouble accepts, i.e. NaN,
# Infinity, decimals with optional exponent and hexadecimal floats with a binary exponent, the last two
# optionally suffixed f/F/d/D. Spark's cast alone would also accept 'nan', 'inf' and 'infinity'.
DOUBLE_PATTERN = (
    r"^[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    r"|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)\z"
)

# Dates: year, month and day of one to four digits each, at the start of the text, the day not
# followed by another digit; anything after it (a time, stray text) is ignored.
DATE_PATTERN = r"^([0-9]{1,4})-([0-9]{1,4})-([0-9]{1,4})(?![0-9])"

# The one date format token a sidecar may declare, and the pattern it stands for.
DATE_FORMAT_TOKEN = "YYYY-MM-DD"
DATE_FORMAT = "yyyy-MM-dd"


def parse_long(c: Column) -> Column:
    """Text to a 64-bit integer: optional sign, ASCII digits, in range; else NULL."""
    value = c.try_cast("long")
    return F.when((value.cast("string") == c) | c.rlike(LONG_PATTERN), value)


def parse_double(c: Column) -> Column:
    """Text to a double, reading every ',' as a decimal mark ('1,234.5' is NULL); else NULL."""
    dotted = F.replace(c, F.lit(","), F.lit("."))
    return F.when(dotted.rlike(DOUBLE_PATTERN), dotted.try_cast("double"))


def parse_date(c: Column, date_format: str | None = DATE_FORMAT) -> Column:
    """Lenient year-month-day parse: out-of-range months and days roll over.

    The value is 1 January of the year, plus month-1 months, plus day-1 days, so '2024-02-30' is
    2024-03-01 and '2024-14-05' is 2025-02-05; '24-01-02' is the year 24. NULL when the text does not
    match, when the year lands outside 1..9999, or when the column has no known format.
    """
    if date_format != DATE_FORMAT:
        return F.lit(None).cast("date")
    year, month, day = (F.regexp_extract(c, DATE_PATTERN, i).try_cast("int") for i in (1, 2, 3))
    start = F.make_date(year, F.lit(1), F.lit(1))
    rolled = F.date_add(F.add_months(start, month - 1), day - 1)
    usual = (F.length(c) == 10) & (c.substr(5, 1) == "-") & (c.substr(8, 1) == "-")
    value = F.coalesce(F.when(usual, c.try_cast("date")), rolled)
    return F.when(F.year(value).between(1, 9999), value)
