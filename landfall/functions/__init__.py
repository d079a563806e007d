"""Column functions: every one maps Column -> Column with built-in Spark expressions only."""

from landfall.functions.text import blank_to_null, normalize_text, trim_text
from landfall.functions.parse import (
    DATE_FORMAT_TOKEN,
    parse_date,
    parse_double,
    parse_long,
)
from landfall.functions.dates import date_to_timestamp, iso_string_to_date, timestamp_to_date
from landfall.functions.fields import field_tokens, field_value, is_blank_line, strip_line_end

__all__ = [
    "DATE_FORMAT_TOKEN",
    "blank_to_null",
    "date_to_timestamp",
    "field_tokens",
    "field_value",
    "is_blank_line",
    "iso_string_to_date",
    "normalize_text",
    "parse_date",
    "parse_double",
    "parse_long",
    "strip_line_end",
    "timestamp_to_date",
    "trim_text",
]
