"""Strict string parsers. Each returns null for invalid input.

Spark's built-in casts are too lenient for validation: they trim whitespace and accept "1987" as a date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, nanvl, regexp_replace, translate, trim, when

INTEGER = r"[+-]?[0-9]+"
PLAIN_DECIMAL = r"[+-]?[0-9]+(?:\.[0-9]+)?"
ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def anchor_pattern(pattern: str) -> str:
    """Anchor a pattern at both ends. Unlike ``$``, this does not allow a trailing newline."""
    return rf"\A(?:{pattern})\z"


def matches(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the pattern."""
    return text.rlike(anchor_pattern(pattern))


def parse_int64(text: Column) -> Column:
    """Parse digits with an optional sign as a 64-bit integer, returning null on overflow."""
    return when(matches(text, INTEGER), text.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """Parse a decimal number without an exponent, or the literal "NaN", as a double."""
    return when(matches(text, f"{PLAIN_DECIMAL}|NaN"), text.try_cast("double"))


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in strict YYYY-MM-DD format, for years 1 to 9999."""
    return when(matches(text, ISO_DATE), text.try_cast("date"))


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null. Single-machine tools write NaN for missing numbers."""
    return nanvl(number, lit(None).cast("double"))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def fold_title(text: Column) -> Column:
    """Normalize a title by trimming it, lowercasing ASCII letters and collapsing repeated spaces."""
    return regexp_replace(lower_ascii(trim(text)), " {2,}", " ")
