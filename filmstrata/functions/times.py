"""Parsing and formatting of the dates and timestamps used by the service and the lake.

All timestamps are ``timestamp_ntz`` values in UTC. Nothing here depends on the session time
zone, so results are the same on every cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_format,
    expr,
    floor,
    left,
    length,
    lit,
    regexp_extract,
    replace,
    rpad,
    rtrim,
    substring,
    timestamp_add,
    try_add,
    try_multiply,
    try_to_date,
    when,
    year,
)

from filmstrata.functions.text import ISO_DATE, matches, anchor_pattern

# The names used in HTTP dates such as "Mon, 14 Jul 2003 00:00:00 GMT".
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

# Epoch values up to this magnitude are interpreted as seconds, larger ones as milliseconds.
MAX_EPOCH_SECONDS = 20_000_000_000

# Inclusive bounds of years 1 to 9999, in microseconds since the Unix epoch.
_MIN_EPOCH_MICROSECONDS = -62_135_596_800_000_000
_MAX_EPOCH_MICROSECONDS = 253_402_300_799_999_999

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"
_HOUR_MINUTE = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_ISO_TIMESTAMP = rf"{ISO_DATE}(?:[T ]{_HOUR_MINUTE}(?::[0-5][0-9](?:\.[0-9]+)?)?(?:Z|[+-]{_HOUR_MINUTE})?)?"
_HTTP_DATE = (
    f"(?i)(?:{'|'.join(WEEKDAYS)}), ([0-9]{{1,2}} (?:{'|'.join(MONTHS)}) (?!0000)[0-9]{{4}})"
    f" {_HOUR_MINUTE}:[0-5][0-9] GMT"
)


def parse_http_date(text: Column) -> Column:
    """Parse the date part of an HTTP date, ignoring case. The weekday is not validated against the date."""
    date_text = regexp_extract(text, anchor_pattern(_HTTP_DATE), 1)
    return when(date_text != "", try_to_date(date_text, "d MMM yyyy"))


def format_http_date(date: Column) -> Column:
    """Format a date as an HTTP date at midnight GMT."""
    return concat(date_format(date, "EEE, dd MMM yyyy"), lit(" 00:00:00 GMT"))


def epoch_seconds(timestamp: Column) -> Column:
    """Return the exact seconds since the Unix epoch, including fractional seconds."""
    return seconds_between(expr(_EPOCH), timestamp)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from ``start`` to ``end``, including fractional seconds."""
    return (end - start).cast("decimal(18,6)")


def _from_microseconds(microseconds: Column) -> Column:
    in_range = microseconds.between(_MIN_EPOCH_MICROSECONDS, _MAX_EPOCH_MICROSECONDS)
    return when(in_range, timestamp_add("MICROSECOND", microseconds, expr(_EPOCH)))


def from_integer_epoch(number: Column) -> Column:
    """Convert 64-bit epoch seconds or milliseconds to a timestamp, or null if outside years 1 to 9999."""
    is_seconds = number.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return _from_microseconds(
        try_multiply(number, when(is_seconds, 1_000_000).otherwise(1_000))
    )


def from_decimal_epoch(number: Column) -> Column:
    """Convert a decimal epoch value like `from_integer_epoch`, truncating to microseconds."""
    factor = when(F.abs(number) <= MAX_EPOCH_SECONDS, 1_000_000).otherwise(1_000)
    # Scale the integer and fractional parts separately, because the full product would exceed 38 digits.
    fraction = (number % 1).cast("decimal(20,19)")
    micros = try_add(
        try_multiply(number.try_cast("bigint"), factor),
        floor(fraction * factor).cast("bigint"),
    )
    return _from_microseconds(micros)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 date, or date and time with an optional offset, as UTC truncated to microseconds."""
    sign = substring(text, -6, 1)
    has_offset = (length(text) > 19) & sign.isin("+", "-")
    local_ts = left(text, length(text) - 6).try_cast("timestamp_ntz")
    offset_minutes = substring(text, -5, 2).try_cast("int") * 60 + substring(
        text, -2, 2
    ).try_cast("int")
    adjusted_ts = timestamp_add(
        "MINUTE", when(sign == "-", offset_minutes).otherwise(-offset_minutes), local_ts
    )
    unadjusted_ts = rtrim(text, lit("Z")).try_cast("timestamp_ntz")
    utc_ts = when(~has_offset, unadjusted_ts).when(
        year(adjusted_ts).between(1, 9999), adjusted_ts
    )
    return when(matches(text, _ISO_TIMESTAMP), utc_ts)


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as "2024-03-09T18:05:00Z", with six fractional digits unless the fraction is zero."""
    text = replace(timestamp.cast("string"), lit(" "), lit("T"))
    width = when(length(text) > 19, 26).otherwise(19)
    return concat(rpad(text, width, lit("0")), lit("Z"))
