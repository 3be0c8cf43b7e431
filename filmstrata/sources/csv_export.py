"""Strict RFC 4180 reader for CSV exports that resolves declared columns by header name.

Spark's CSV source silently accepts malformed quoting, merges subsequent records after an unmatched
quote, and reads a file with multiline fields in a single task. This module splits and validates
records with column expressions, so each is either parsed into typed columns or rejected with a reason.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    isnotnull,
    isnull,
    last,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from filmstrata.functions.lists import concat_matching_labels
from filmstrata.functions.text import lower_ascii, matches
from filmstrata.operators.frames import union_by_name, with_columns_evaluated_once
from filmstrata.operators.joins import lookup_join
from filmstrata.session import materialize

_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|[^",\r\n]*+)'

# Quotes further apart than this are treated as two unmatched quotes rather than one quoted field.
MAX_RECORD_BYTES = 64 << 20


class MissingColumnError(ValueError):
    """Raised when a file's header is missing a required column."""


@dataclass(frozen=True)
class CsvColumn:
    """A CSV column definition. ``parse`` returns null for invalid text; columns without ``stored_as`` are dropped."""

    header: str
    stored_as: str | None = None
    parse: Callable[[Column], Column] = lambda text: text


@dataclass(frozen=True)
class CsvLayout:
    """An export's columns in their default order. Set ``multiline`` if quoted fields may contain line breaks."""

    columns: tuple[CsvColumn, ...]
    multiline: bool = False
    max_record_bytes: int = MAX_RECORD_BYTES


def split_fields(line: Column) -> Column:
    """Split a record into fields, preserving their quotes. Return null if the record is malformed."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    fields = when(line.contains('"'), quoted_fields).otherwise(split(line, ","))
    return when(matches(line, rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"), fields)


def parse_records(records: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse each ``csv_line`` into typed columns and add a rejection ``reason``, which is null for valid lines.

    Records from `read_records` use the column order of their file's header; others use the layout's.
    The reason is "shape" for a malformed record, or the header of the first unparseable field. Empty fields
    become null and whitespace is not trimmed. A repeated header is rejected like any other line with text
    in numeric columns. The raw text is retained only for rejected lines.
    """
    line = col("csv_line")
    has_header = "header" in records.columns
    expected_field_count = col("header.width") if has_header else len(layout.columns)
    fields = when(array_size("_split") == expected_field_count, col("_split"))
    stored_columns = [
        (index, column)
        for index, column in enumerate(layout.columns)
        if column.stored_as
    ]

    positions = {
        index: col("header.places")[index] if has_header else index
        for index, _ in stored_columns
    }
    raw_values = {
        f"_text_{index}": unquote(col("_fields")[position])
        for index, position in positions.items()
    }
    typed_values = {
        column.stored_as: column.parse(col(f"_text_{index}"))
        for index, column in stored_columns
    }
    reason = when(isnull("_fields"), "shape")
    for index, column in stored_columns:
        reason = reason.when(
            isnotnull(f"_text_{index}") & isnull(column.stored_as), column.header
        )

    split_df = records.withColumn("_split", split_fields(line)).withColumn(
        "_fields", fields
    )
    typed_df = split_df.withColumns(raw_values).withColumns(typed_values)
    parsed_df = with_columns_evaluated_once(
        typed_df, {name: col(name) for name in typed_values} | {"reason": reason}
    )
    rejected_text = when(isnotnull("reason"), line)
    return parsed_df.drop("header", "_split", "_fields", *raw_values).withColumn(
        "csv_line", rejected_text
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a field from `split_fields`. Return null if it is empty."""
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def read_records(spark: SparkSession, path: str, layout: CsvLayout) -> DataFrame:
    """Read the CSV records at ``path`` as ``source_file``, ``place`` (position in file), ``header`` and ``csv_line``.

    The first line of each file is its header. Columns may appear in any order and ASCII case, and extra
    columns are allowed. Raises `MissingColumnError` if a file is missing a required column.
    """
    text_df = spark.read.text(path, lineSep="\n")
    lines = text_df.select(
        col("_metadata.file_path").alias("source_file"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("csv_line"),
    )
    position = struct("block", monotonically_increasing_id().alias("number"))
    lines = materialize(lines.withColumn("place", position), "csv-lines")
    headers = _parse_headers(lines, layout)

    data_lines = lookup_join(lines, headers, ["source_file"]).filter(
        "place != header.place"
    )
    records = (
        _merge_multiline_records(data_lines, layout.max_record_bytes)
        if layout.multiline
        else data_lines
    )
    return records.select(
        "source_file",
        "place",
        "header",
        _strip_carriage_return(col("csv_line")).alias("csv_line"),
    )


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _parse_headers(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return each file's ``header``: position (``place``), field count (``width``) and column indexes (``places``)."""
    first_lines = (
        lines.filter("block = 0")
        .groupBy("source_file")
        .agg(F.min(struct("place", "csv_line")).alias("first"))
    )
    first_lines = first_lines.select("source_file", "first.*")
    names = transform(
        split_fields(_strip_carriage_return(col("csv_line"))),
        lambda name: lower_ascii(unquote(name)),
    )
    positions = array(
        *(
            (array_position("names", column.header.lower()) - 1).cast("int")
            for column in layout.columns
        )
    )
    header = struct(
        "place", array_size("names").alias("width"), positions.alias("places")
    ).alias("header")
    headers = materialize(
        first_lines.withColumn("names", names).select("source_file", header),
        "csv-headers",
    )

    missing_columns = concat_matching_labels(
        (column.header, coalesce(col("header.places")[index] < 0, lit(True)))
        for index, column in enumerate(layout.columns)
        if column.stored_as
    )
    if (
        invalid_header := headers.select("source_file", missing_columns.alias("names"))
        .filter("names != ''")
        .first()
    ):
        raise MissingColumnError(
            f"{invalid_header.source_file} lacks the column {invalid_header.names}"
        )
    return headers


def _merge_multiline_records(lines: DataFrame, max_record_bytes: int) -> DataFrame:
    """Merge the physical lines of records whose quoted fields contain line breaks.

    A line with an unclosed quoted field starts a candidate record that extends to the line closing it.
    A candidate that is unterminated, oversized or malformed is emitted as separate lines, so an unmatched
    quote invalidates only one line. Candidate sizes are checked before their lines are collected, so no
    task buffers more than ``max_record_bytes`` of a candidate.
    """
    keys = ["source_file", "start"]
    columns = ["source_file", "header", "place", "csv_line"]
    lines_with_starts = materialize(_with_record_starts(lines), "csv-lines")
    can_merge = bool_or("closes") & (
        F.sum(octet_length("csv_line") + 1) <= max_record_bytes
    )
    mergeable = (
        lines_with_starts.filter("start != place")
        .groupBy(*keys)
        .agg(can_merge.alias("gather"))
        .filter("gather")
    )
    flagged_lines = lookup_join(
        lines_with_starts, materialize(mergeable, "csv-candidates"), keys, "left"
    )

    sorted_lines = sort_array(collect_list(struct("place", "csv_line"))).alias("pieces")
    merged_text = array_join("pieces.csv_line", "\n")
    is_valid = array_size(split_fields(_strip_carriage_return(merged_text))) == col(
        "header.width"
    )
    merged = array(struct(col("start").alias("place"), merged_text.alias("csv_line")))
    candidates = (
        flagged_lines.filter("gather").groupBy(*keys, "header").agg(sorted_lines)
    )
    records = candidates.select(
        "source_file", "header", inline(when(is_valid, merged).otherwise(col("pieces")))
    )
    return flagged_lines.filter("gather is null").select(*columns).unionByName(records)


def _with_record_starts(lines: DataFrame) -> DataFrame:
    """Add the ``start`` position of each line's candidate record, computed per file block.

    Each line affects the quote state (whether a quoted field is open) in one of three ways: a line that
    can continue a quoted field preserves it, one that could either open or close a field toggles it, and
    any other line resets it. A block's net effect can therefore be aggregated without its initial state.
    """
    line = col("csv_line")
    unclosed_pattern = rf'(?:{_FIELD_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}'
    quote_flags = {
        "inside": matches(line, rf'{_QUOTED_TEXT_PATTERN}(?:",{unclosed_pattern})?'),
        "closes": matches(line, rf'{_QUOTED_TEXT_PATTERN}"(?:,{_FIELD_PATTERN})*+\r?'),
        "opens": matches(line, unclosed_pattern),
    }
    inside = col("inside")
    closes = col("closes")
    opens = col("opens")
    transitions = {
        "turn": when(~inside, col("place")),
        "sets": when(~inside & ~(opens & closes), opens.cast("int")),
        "flips": (opens & closes).cast("int"),
    }
    lines = materialize(
        lines.withColumns(quote_flags).withColumns(transitions), "csv-lines"
    )

    last_reset = F.max(when(isnotnull("sets"), struct("place", "sets")))
    toggle_positions = collect_list(when(col("flips") == 1, col("place")))
    blocks = (
        lines.groupBy("source_file", "block")
        .agg(
            F.max("turn").alias("turn"),
            last_reset.alias("setter"),
            toggle_positions.alias("flippers"),
        )
        .select("*", "setter.*")
        .withColumn(
            "flips",
            size(
                F.filter("flippers", lambda pos: isnull("place") | (pos > col("place")))
            ),
        )
    )
    is_open, last_transition = _quote_state_before(
        Window.partitionBy("source_file").orderBy("block")
    )
    # Seed each block with the state from the preceding blocks, as a row with a null ``place`` so it sorts first.
    initial_states = blocks.select(
        "source_file",
        "block",
        is_open.alias("sets"),
        lit(0).alias("flips"),
        last_transition.alias("turn"),
    )

    is_open, last_transition = _quote_state_before(
        Window.partitionBy("source_file", "block").orderBy("place")
    )
    start = when((is_open == 1) & (inside | closes), last_transition).otherwise(
        col("place")
    )
    with_starts = union_by_name([lines, initial_states]).withColumn("start", start)
    return with_starts.filter(isnotnull("place")).select(
        "source_file", "header", "place", "start", "closes", "csv_line"
    )


def _quote_state_before(order: WindowSpec) -> tuple[Column, Column]:
    """Return the quote state before each row (1 if a field is open, else 0) and the position of the last transition."""
    preceding_rows = order.rowsBetween(Window.unboundedPreceding, -1)
    toggle_count = coalesce(F.sum("flips").over(preceding_rows), lit(0))
    reset_offset = coalesce(
        last(col("sets") - toggle_count, ignorenulls=True).over(preceding_rows), lit(0)
    )
    return (reset_offset + toggle_count) % 2, F.max("turn").over(preceding_rows)
