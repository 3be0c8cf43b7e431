"""Limit/offset pagination for a single request, or for an entire request log in one join."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from filmstrata.functions.text import matches
from filmstrata.operators.joins import fits_broadcast, lookup_join
from filmstrata.operators.ordering import IndexedTable, add_global_index
from filmstrata.session import materialize

# The service's default and maximum page sizes.
DEFAULT_PAGE_SIZE = 20
MAX_PAGE_SIZE = 2000

# Block size for joining requests to rows: about one small page, or a fraction of a large one.
_BLOCK_ROWS = 64
# Cap the number of block ranges per collection so that any subset of range ids can be broadcast.
_MAX_RANGES = 1 << 20


def _parse_integer_argument(argument: Column) -> Column:
    return when(matches(argument, " *[+-]?[0-9]{1,18} *"), argument.try_cast("bigint"))


def page_limit(argument: Column) -> Column:
    """Parse a limit argument and clamp it to the allowed range, using the default if it is not an integer."""
    requested_limit = coalesce(
        _parse_integer_argument(argument), lit(DEFAULT_PAGE_SIZE)
    )
    return greatest(least(requested_limit, lit(MAX_PAGE_SIZE)), lit(0)).cast("int")


def page_offset(argument: Column) -> Column:
    """Parse an offset argument, using 0 if it is negative or not an integer."""
    return greatest(_parse_integer_argument(argument), lit(0))


def page_count(limit: Column, offset: Column, total: Column) -> Column:
    """Return the number of rows on a page."""
    return greatest(least(limit, total - offset), lit(0)).cast("int")


def next_offset(limit: Column, offset: Column, total: Column) -> Column:
    """Return the next page's offset, or null. A page with limit 0 has no next page, as it would link to itself."""
    return when((limit > 0) & (offset + limit < total), offset + limit)


def next_link(path: str, limit: Column, offset: Column, total: Column) -> Column:
    """Build the HTTP Link header for the next page, or null on the last page."""
    link_parts = (
        lit(f"<{path}?limit="),
        limit,
        lit("&offset="),
        next_offset(limit, offset, total),
    )
    return concat(*link_parts, lit('>; rel="next"'))


def get_page(
    df: DataFrame,
    order: Sequence[Column | str],
    limit: int = DEFAULT_PAGE_SIZE,
    offset: int = 0,
) -> DataFrame:
    """Return one page using a top-k scan without a shuffle. For deep offsets or many pages, use `serve_pages`."""
    return (
        df.orderBy(*order)
        .offset(max(offset, 0))
        .limit(min(max(limit, 0), MAX_PAGE_SIZE))
    )


def build_page_documents(
    collection: IndexedTable, record: Column, page_size: int = MAX_PAGE_SIZE
) -> DataFrame:
    """Group the collection into one row per page, with ordered ``data`` and a ``pagination`` envelope."""
    offset = col("position") - col("position") % page_size
    sorted_records = sort_array(
        collect_list(struct("position", record.alias("record")))
    )["record"]
    pagination = struct(
        lit(page_size).alias("limit"),
        "offset",
        size("data").alias("count"),
        lit(collection.total).cast("bigint").alias("total"),
    )
    pages = collection.rows.groupBy(offset.alias("offset")).agg(
        sorted_records.alias("data")
    )
    return pages.select("data", pagination.alias("pagination"))


def serve_pages(requests: DataFrame, collection: IndexedTable) -> DataFrame:
    """Join each request, defined by ``page_limit`` and ``page_offset``, to the rows on its page.

    The result has the columns of both inputs and a zero-based ``page_position``.
    """
    requests_with_bounds = requests.withColumns(
        {"_first": lit(0), "_total": lit(collection.total)}
    )
    return _join_ranges(requests_with_bounds, collection.rows, collection.total)


def serve_grouped_pages(
    requests: DataFrame, df: DataFrame, group_col: str, order: Sequence[str]
) -> DataFrame:
    """Like `serve_pages`, but paginate within the rows that match each request's ``group_col`` value.

    All groups share one global index, so even the largest group is sorted across multiple tasks.
    """
    indexed, total = add_global_index(df, [group_col, *order])
    bounds = indexed.groupBy(group_col).agg(
        F.min("position").alias("_first"), count("*").alias("_total")
    )
    return _join_ranges(
        lookup_join(requests, materialize(bounds, "extents"), [group_col]),
        indexed.drop(group_col),
        total,
    )


def filter_requested_ranges(
    indexed: DataFrame, total: int, block_starts: DataFrame
) -> DataFrame:
    """Filter to the position ranges that contain a requested block, without shuffling the indexed rows."""
    range_size = _BLOCK_ROWS * max(1, math.ceil(total / _BLOCK_ROWS / _MAX_RANGES))
    range_ids = (
        block_starts.toDF("start")
        .select(expr(f"start div {range_size}").alias("_stretch"))
        .distinct()
    )
    return indexed.join(
        broadcast(range_ids), expr(f"position div {range_size} = _stretch"), "left_semi"
    )


def _join_ranges(requests: DataFrame, indexed: DataFrame, total: int) -> DataFrame:
    """Run a range join as an equi-join on blocks, salted because requests are skewed towards the first pages."""
    start = col("_first") + col("page_offset")
    row_count = page_count(col("page_limit"), col("page_offset"), col("_total"))
    page_position = col("position") - start

    def get_block_start(position: Column) -> Column:
        return position - position % _BLOCK_ROWS

    blocks = sequence(
        get_block_start(start), get_block_start(start + row_count - 1), lit(_BLOCK_ROWS)
    )
    request_blocks = requests.withColumn("_block", explode(when(row_count > 0, blocks)))
    rows_with_block = indexed.withColumn("_block", get_block_start(col("position")))
    if fits_broadcast(rows_with_block):
        joined = request_blocks.join(broadcast(rows_with_block), "_block")
    else:
        joined = lookup_join(
            request_blocks,
            filter_requested_ranges(
                rows_with_block, total, request_blocks.select("_block")
            ),
            ["_block"],
        )
    return (
        joined.filter((page_position >= 0) & (page_position < row_count))
        .withColumn("page_position", page_position.cast("int"))
        .drop("_block", "_first", "_total", "position")
    )
