"""Global row numbering without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, shiftright

from filmstrata.functions.lists import array_literal
from filmstrata.session import materialize

# Number of low bits that monotonically_increasing_id uses for the row number within a partition.
_ROW_BITS = 33


class IndexedTable(NamedTuple):
    """A table whose ``position`` column is a unique, contiguous index from 0 to ``total`` - 1."""

    rows: DataFrame
    total: int


def add_global_index(df: DataFrame, order: Sequence[Column | str]) -> IndexedTable:
    """Add a global row index sorted by ``order``. Only identical rows may tie in that order.

    Rows are range-partitioned, sorted and numbered within each partition. The result is materialized so
    that partition boundaries cannot change on a task retry. A row's position is its local number plus
    the sizes of the preceding partitions. Partitioning uses the full sort key, so a skewed leading key
    is spread over many partitions.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    with_ids = materialize(
        sorted_df.withColumn("_id", monotonically_increasing_id()), "ordered"
    )

    partition_id = shiftright("_id", _ROW_BITS).cast("int")
    row_counts = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(i, 0) for i in range(max(row_counts, default=0) + 1)),
            initial=0,
        )
    )

    partition_offset = array_literal(offsets, "bigint")[partition_id]
    position = partition_offset + col("_id").bitwiseAND((1 << _ROW_BITS) - 1)
    return IndexedTable(
        with_ids.withColumn("position", position).drop("_id"), offsets[-1]
    )
