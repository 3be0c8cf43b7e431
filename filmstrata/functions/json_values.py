"""Typed parsers for JSON values stored as ``variant``. Each returns null for invalid input.

A variant preserves information that a typed JSON reader loses: whether 7 was a number or a string,
whether a field was null or missing, and the full precision of large integers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    json_array_length,
    lit,
    octet_length,
    regexp_replace,
    schema_of_variant,
    struct,
    substring_index,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from filmstrata.functions import times
from filmstrata.functions.text import INTEGER, PLAIN_DECIMAL, matches

KEEP_NULLS = {"ignoreNullFields": "false"}
ANY_STRING_LENGTH = {"maxStringLen": str(2**31 - 1)}

_END_SENTINEL = "end of document 6f1c9a"
_EXACT_DECIMAL_TYPE = "decimal(38,19)"
_SHORT_DECIMAL = r"[+-]?[0-9]{1,19}(?:\.[0-9]{1,19})?"
# A number with an exponent or more than 38 digits, which a variant would store as a double.
_INEXACT_NUMBER = r"[:,\[]\s*+-?(?:[0-9.]{39}|[0-9.]++[eE])"
# Documents below this size cannot exceed the parser's string length limit or the variant size limit.
_SAFE_DOCUMENT_BYTES = 16 << 20


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Configure Spark to keep the last value of a duplicate JSON key instead of rejecting the document.

    The setting is left enabled because Spark reads it at execution time, not when the plan is built.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive ``value``, evaluating the value once however often it is referenced."""
    return transform(array(value), lambda x: func(x))[0]


def _wrap_with_sentinel(text: Column) -> Column:
    # Spark's parsers stop after the first value. Requiring a sentinel right after it detects trailing text.
    return concat(lit("["), text, lit(f',"{_END_SENTINEL}"]'))


def parses_exactly(text: Column) -> Column:
    """Return whether `parse_document` is guaranteed not to lose precision or hit a size or depth limit.

    The result is never null. This scans the text without building a variant, so it is much cheaper than parsing.
    """
    is_safe = (octet_length(text) < _SAFE_DOCUMENT_BYTES) & ~text.rlike(_INEXACT_NUMBER)
    return when(is_safe, json_array_length(_wrap_with_sentinel(text))).eqNullSafe(2)


def parse_long_strings(text: Column) -> Column:
    """Parse text known to be a single JSON value into a variant, with no limit on string length."""
    return get(
        from_json(
            concat(lit("["), text, lit("]")), "array<variant>", ANY_STRING_LENGTH
        ),
        0,
    )


def parse_document(text: Column, **paths: str) -> Column:
    """Extract the named ``paths``, such as "pagination.total", from a JSON document as a struct of variants.

    Returns null unless the text is exactly one complete JSON value.
    """

    def extract_paths(wrapped: Column) -> Column:
        fields = [
            try_variant_get(wrapped, f"$[0].{path}", "variant").alias(name)
            for name, path in paths.items()
        ]
        return when(
            try_variant_get(wrapped, "$[1]", "string") == _END_SENTINEL, struct(*fields)
        )

    return bind(try_parse_json(_wrap_with_sentinel(text)), extract_paths)


def parse_quoted_document(text: Column) -> Column:
    """Parse one complete JSON value into a variant, allowing single-quoted keys and strings."""
    options = {"allowSingleQuotes": "true", "allowNonNumericNumbers": "false"}
    parsed = from_json(_wrap_with_sentinel(text), "array<variant>", options)
    return bind(
        parsed,
        lambda pair: when(
            get(pair, 1).try_cast("string") == _END_SENTINEL, get(pair, 0)
        ),
    )


def as_object_map(value: Column) -> Column:
    """Cast a JSON object to a map of string keys to variants."""
    return value.try_cast("map<string,variant>")


def as_variant_array(value: Column) -> Column:
    """Cast a JSON array to an array of variants."""
    return value.try_cast("array<variant>")


def as_string(value: Column) -> Column:
    """Extract a JSON string. Numbers are not coerced to strings."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_strict_integer(value: Column) -> Column:
    """Extract a 64-bit JSON integer written without a fraction or exponent."""
    return when(
        schema_of_variant(value) == "BIGINT", _number_text(value).try_cast("bigint")
    )


def _number_text(value: Column) -> Column:
    """Return the unquoted text of a number or numeric string. This is much cheaper than casting to string."""
    return btrim(to_json(value), lit('"'))


def _parse_exact_decimal(number_text: Column) -> Column:
    """Parse a decimal with up to 19 digits on each side of the decimal point.

    Longer numbers are not rounded, since that could turn them into integers. Excess fractional digits
    set the last digit to 1 and overflow is clamped to the maximum magnitude, so range and precision
    checks treat the result the same as the original number.
    """
    clamped = regexp_replace(number_text, r"(?<=\.[0-9]{18})0*[1-9][0-9]*\z", "1")
    clamped = regexp_replace(clamped, r"[0-9.]+E-(?:[2-9][0-9]|[0-9]{3})\z", "1E-19")
    clamped = regexp_replace(
        clamped,
        r"(?<![0-9.])(?:0*[1-9][0-9]{19}.*|[0-9.]+E(?:19|[2-9][0-9]|[0-9]{3})|Infinity)\z",
        "9" * 19,
    )
    return clamped.try_cast(_EXACT_DECIMAL_TYPE)


def as_decimal(value: Column) -> Column:
    """Parse a decimal from a JSON number, or from a numeric string without an exponent."""
    number_text = _number_text(value)
    return when(
        matches(number_text, _SHORT_DECIMAL), number_text.try_cast(_EXACT_DECIMAL_TYPE)
    ).when(
        matches(number_text, PLAIN_DECIMAL) | (schema_of_variant(value) == "DOUBLE"),
        _parse_exact_decimal(number_text),
    )


def as_integer(value: Column) -> Column:
    """A whole number of 64 bits in any of the forms 7, 7.0, "7", " 7.0 " or a boolean.

    A double is none, as it may have become whole by rounding.
    """
    variant_type = schema_of_variant(value)
    text = _number_text(value)
    return (
        when(variant_type == "BIGINT", text.try_cast("bigint"))
        .when(variant_type == "BOOLEAN", value.try_cast("bigint"))
        .when(variant_type == "DOUBLE", None)
        .when(
            matches(text, rf" *{INTEGER}(?:\.0+)? *"),
            substring_index(text, ".", 1).try_cast("bigint"),
        )
    )


def as_http_date(value: Column) -> Column:
    """Parse a JSON string as an HTTP date."""
    return times.parse_http_date(as_string(value))


def as_timestamp(value: Column) -> Column:
    """Parse a timestamp from epoch seconds or milliseconds (number or string), or from an ISO 8601 string."""
    return coalesce(
        times.from_integer_epoch(as_strict_integer(value)),
        bind(as_decimal(value), times.from_decimal_epoch),
        bind(as_string(value), times.parse_iso_timestamp),
    )
