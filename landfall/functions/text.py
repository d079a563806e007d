"""Trimming and blank handling.

Extract values are trimmed the way the JVM's ``String.trim`` does it: every character from U+0000 to
U+0020 (space, tab, CR, LF and the other ASCII controls) goes at both ends, while U+00A0, U+FEFF and the
other Unicode spaces stay. Spark's own ``trim`` removes only spaces, so the set is passed explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters U+0000 through U+0020, in code point order: the set stripped at both ends.
TRIM_CHARACTERS = "".join(chr(code) for code in range(0x00, 0x21))


def trim_text(c: Column) -> Column:
    """Null-safe trim of U+0000..U+0020 at both ends; inner characters never change."""
    return F.btrim(c, F.lit(TRIM_CHARACTERS))


def blank_to_null(c: Column) -> Column:
    """NULL when the text is NULL or trims to empty; otherwise the text unchanged (untrimmed)."""
    return F.when(trim_text(c) != F.lit(""), c)


def normalize_text(c: Column) -> Column:
    """Trim, then turn empty text into NULL: the cleaning applied to every extract cell."""
    return F.nullif(trim_text(c), F.lit(""))
