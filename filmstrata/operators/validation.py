"""Declarative schema validation for raw JSON, using only column expressions.

A `RecordSchema` defines its fields, how each is parsed, and the rules each value must satisfy.
`validate` produces typed values and a list of all field errors in a single narrow transformation.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    is_variant_null,
    isnull,
    lit,
    map_keys,
    size,
    struct,
    to_json,
    transform,
    when,
)

from filmstrata.functions.json_values import as_variant_array, as_object_map
from filmstrata.operators.frames import with_columns_evaluated_once

ERROR_LIST_TYPE = "array<struct<field_path: string, error: string, message: string, value_json: string>>"


@dataclass(frozen=True)
class ValidationRule:
    """A predicate on a parsed value, with the error code and message to report when it fails."""

    error: str
    message: str
    holds: Callable[[Column], Column]


def greater_than(bound: int) -> ValidationRule:
    return ValidationRule(
        "greater_than", f"must be above {bound}", lambda value: value > bound
    )


def at_least(bound: int) -> ValidationRule:
    return ValidationRule(
        "greater_than_equal", f"must be at least {bound}", lambda value: value >= bound
    )


def at_most(bound: int) -> ValidationRule:
    return ValidationRule(
        "less_than_equal", f"must be at most {bound}", lambda value: value <= bound
    )


def min_length(length: int) -> ValidationRule:
    return ValidationRule(
        "string_too_short",
        f"must have a length of at least {length}",
        lambda value: F.length(value) >= length,
    )


def max_length(length: int) -> ValidationRule:
    return ValidationRule(
        "string_too_long",
        f"must have a length of at most {length}",
        lambda value: F.length(value) <= length,
    )


def fits_decimal(precision: int, scale: int) -> ValidationRule:
    """Require a lossless cast to ``decimal(precision, scale)``, ignoring trailing zeros."""
    return ValidationRule(
        "decimal_digits",
        f"must have at most {precision} digits, {scale} of them after the point",
        lambda value: value.try_cast(f"decimal({precision},{scale})").eqNullSafe(value),
    )


def _empty_errors() -> Column:
    return array().cast(ERROR_LIST_TYPE)


def _single_error(path: Column, raw: Column, error: str, message: str) -> Column:
    return array(struct(path, lit(error), lit(message), to_json(raw))).cast(
        ERROR_LIST_TYPE
    )


def _missing_or_invalid_errors(
    raw: Column, path: Column, expected: str, optional: bool = False
) -> Column:
    """Return the errors for a field whose parsed value is null."""
    if optional:
        when_missing = when(raw.isNull() | is_variant_null(raw), _empty_errors())
    else:
        when_missing = when(
            raw.isNull(), _single_error(path, raw, "missing", "is required")
        )
    return when_missing.otherwise(
        _single_error(path, raw, "wrong_type", f"must be {expected}")
    )


@dataclass(frozen=True)
class ValueType:
    """A field type. ``read`` parses a JSON value, returning null if it is not as ``expected`` (e.g. "an integer")."""

    expected: str
    read: Callable[[Column], Column]


@dataclass(frozen=True)
class Field:
    """A scalar field. Falls back to the ``alias`` key if its own key is missing.

    An optional field may be null or missing. Only the first failing rule in ``rules`` is reported.
    """

    name: str
    type: ValueType
    rules: tuple[ValidationRule, ...] = ()
    optional: bool = False
    stored_as: str | None = None
    alias: str | None = None

    def raw(self, members: Column) -> Column:
        return (
            coalesce(members[self.name], members[self.alias])
            if self.alias
            else members[self.name]
        )

    def read(self, raw: Column) -> Column:
        return self.type.read(raw)

    def errors(self, raw: Column, value: Column, path: Column) -> Column:
        errors = when(
            value.isNull(),
            _missing_or_invalid_errors(raw, path, self.type.expected, self.optional),
        )
        for rule in self.rules:
            errors = errors.when(
                ~rule.holds(value), _single_error(path, raw, rule.error, rule.message)
            )
        return errors.otherwise(_empty_errors())

    def store(self, value: Column) -> Column:
        return value.try_cast(self.stored_as) if self.stored_as else value


@dataclass(frozen=True)
class ListField:
    """A required, possibly empty list of nested records with their own schema."""

    name: str
    element: RecordSchema

    def raw(self, members: Column) -> Column:
        return members[self.name]

    def read(self, raw: Column) -> Column:
        items = transform(
            as_variant_array(raw),
            lambda item: struct(item.alias("raw"), as_object_map(item).alias("keys")),
        )
        return transform(
            items, lambda item: item.withField("read", self.element.read(item["keys"]))
        )

    def errors(self, raw: Column, value: Column, path: Column) -> Column:
        def get_element_errors(item: Column, index: Column) -> Column:
            return self.element.errors(
                item["raw"], item["keys"], item["read"], concat_ws(".", path, index)
            )

        element_errors = flatten(transform(value, get_element_errors))
        return when(
            value.isNull(), _missing_or_invalid_errors(raw, path, "a list")
        ).otherwise(element_errors)

    def store(self, value: Column) -> Column:
        return transform(value, lambda item: self.element.store(item["read"]))


@dataclass(frozen=True)
class RecordSchema:
    """The schema of a JSON object. Keys are case-sensitive, and undeclared keys are allowed."""

    fields: tuple[Field | ListField, ...]

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    def with_changed(self, name: str, **changes: object) -> RecordSchema:
        """Return a copy of the schema with the given attributes of one field replaced."""
        return RecordSchema(
            tuple(
                replace(field, **changes) if field.name == name else field
                for field in self.fields
            )
        )

    def read(self, members: Column) -> Column:
        return struct(
            *[field.read(field.raw(members)).alias(field.name) for field in self.fields]
        )

    def errors(
        self, raw: Column, members: Column, parsed: Column, path: Column | None = None
    ) -> Column:
        prefix = [] if path is None else [path]
        field_errors = [
            field.errors(
                field.raw(members),
                parsed[field.name],
                concat_ws(".", *prefix, lit(field.name)),
            )
            for field in self.fields
        ]
        type_error = _single_error(
            lit("record") if path is None else path,
            raw,
            "wrong_type",
            "must be an object",
        )
        return when(members.isNull(), type_error).otherwise(concat(*field_errors))

    def store(self, parsed: Column) -> Column:
        return struct(
            *[
                field.store(parsed[field.name]).alias(field.name)
                for field in self.fields
            ]
        )

    def unexpected_keys(self, members: Column) -> Column:
        return reduce(array_remove, self.names, map_keys(members))


def validate(
    df: DataFrame, schema: RecordSchema, record_col: str = "record"
) -> DataFrame:
    """Validate the variant column ``record_col`` against ``schema`` and add three columns.

    ``values`` is a struct of the typed fields, each null if unparseable. ``errors`` lists every invalid
    field as (field_path, error, message, value_json) and is empty for a valid record.
    ``unexpected_fields`` lists the undeclared top-level keys. If ``df`` has a ``verbatim`` column mapping
    paths such as ".genres.0.id" to JSON text, errors report that text instead of the serialized variant.
    """
    parsed, result_cols = _build_validation_expressions(
        schema, "verbatim" in df.columns
    )
    raw = col(record_col)
    parsed_df = df.withColumns(
        {"_raw": raw, "_members": as_object_map(raw)}
    ).withColumn("_read", parsed)
    return with_columns_evaluated_once(parsed_df, result_cols).drop(
        "_raw", "_members", "_read"
    )


def _with_raw_value(error: Column) -> Column:
    path = when(isnull("_members"), "").otherwise(concat(lit("."), error["field_path"]))
    raw_json = when(
        error["error"] != "missing",
        coalesce(col("verbatim")[path], error["value_json"]),
    )
    return error.withField("value_json", raw_json)


@cache
def _build_validation_expressions(
    schema: RecordSchema, has_verbatim: bool
) -> tuple[Column, dict[str, Column]]:
    """Build the parsing and validation expressions. Cached to save about a second per streaming micro-batch."""
    members = col("_members")
    parsed = col("_read")
    errors = schema.errors(col("_raw"), members, parsed)
    result_cols = {
        "values": schema.store(parsed),
        "errors": transform(errors, _with_raw_value) if has_verbatim else errors,
        "unexpected_fields": schema.unexpected_keys(members),
    }
    return schema.read(members), result_cols


def is_valid() -> Column:
    """Return a predicate that is true for `validate` output rows with no errors."""
    return size("errors") == 0
