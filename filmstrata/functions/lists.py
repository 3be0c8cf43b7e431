"""Helpers for nested genre arrays, composite keys and lists of validation labels."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    concat_ws,
    from_json,
    lit,
    sort_array,
    transform,
    when,
)


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build a constant array from a single literal. ``lit`` would build one expression per element."""
    return from_json(
        lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def distinct_ids(entries: Column) -> Column:
    """Return the distinct non-null ids from an array of (id, name) structs, in ascending order."""
    return sort_array(array_distinct(array_compact(entries["id"])))


def format_entries(entries: Column) -> Column:
    """Format (id, name) structs as "7:Far Trek|9:Pratfall". An empty array becomes "" and null stays null."""
    return array_join(
        transform(entries, lambda entry: concat_ws(":", entry["id"], entry["name"])),
        "|",
    )


def format_key(columns: Sequence[str]) -> Column:
    """Format a single-column or composite key as "17" or "17:4"."""
    return concat_ws(":", *columns)


def concat_matching_labels(conditions: Iterable[tuple[str, Column]]) -> Column:
    """Return the comma-separated labels whose condition is true, or an empty string if none match."""
    return concat_ws(
        ",", *[when(condition, lit(label)) for label, condition in conditions]
    )
