"""General-purpose DataFrame transformations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the columns of ``schema`` in order, dropping extra ones and filling missing ones with nulls."""
    existing_columns = set(df.columns)
    columns = [
        (col(field.name) if field.name in existing_columns else lit(None))
        .cast(field.dataType)
        .alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return df.select(*columns)


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each once per row even if it is filtered on later.

    Predicate pushdown inlines projected expressions into the filter, so a parsing expression is
    re-evaluated for every reference. Using a generator blocks the pushdown.
    """
    generator = inline(
        array(struct(*[value.alias(name) for name, value in columns.items()]))
    )
    return df.select(*[name for name in df.columns if name not in columns], generator)


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per key, with their 1-based row number in ``place``.

    Spark also applies the limit map-side, so a hot key shuffles at most ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the entire first row in ``order`` regardless of input order."""
    return top_per_key(df, keys, order, 1).drop("place")
