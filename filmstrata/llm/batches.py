"""Process text in size-bounded Arrow chunks to keep task memory independent of partition size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from filmstrata.llm.corpus import other_columns, text_or_empty

CHUNK_BYTES = 1 << 20

BatchFunction = Callable[[pa.Array], Sequence]


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into chunks whose first column holds at most ``limit`` bytes or items, plus one row."""
    for batch in batches:
        column = batch.column(0)
        sizes = (
            pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
        )(column).to_numpy()
        starts = run_starts(sizes_to_offsets(sizes)[:-1] // limit)
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()


def map_values(
    df: DataFrame,
    input_col: str,
    value: Column,
    func: BatchFunction,
    schema: str,
    limit: int,
) -> DataFrame:
    """Replace ``input_col`` with the columns in ``schema``, computed by applying ``func`` to chunks of ``value``.

    All other columns pass through, unless overwritten by a new column of the same name.
    """
    added_schema = StructType.fromDDL(schema)
    input_df = df.select(value, *other_columns(df, input_col, *added_schema.names))
    output_schema = StructType(input_df.schema.fields[1:] + added_schema.fields)
    names = output_schema.names
    types = [to_arrow_type(field.dataType) for field in added_schema]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, limit):
            columns = [
                pa.array(values, dtype)
                for values, dtype in zip(func(chunk.column(0)), types, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(chunk.columns[1:] + columns, names)

    return input_df.toDF(*(f"_{i}" for i in range(len(input_df.columns)))).mapInArrow(
        map_batches, output_schema
    )


def map_texts(
    df: DataFrame,
    input_col: str,
    func: BatchFunction,
    schema: str,
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `map_values` to a text column. ``func`` receives UTF-8 bytes, with nulls treated as empty strings."""
    return map_values(
        df, input_col, text_or_empty(input_col).cast("binary"), func, schema, limit
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive slices of the given sizes, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate((np.ones(min(len(values), 1), bool), values[1:] != values[:-1]))
    )


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the given ranges into a single index array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the raw bytes of ``values``, split at the given item offsets."""
    byte_offsets = pa.array(
        np.asarray(offsets) * values.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def tokenize_lowercase(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace into byte-string tokens, lowercasing only A-Z."""
    tokens = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    )
    values = tokens.values.view(pa.binary())
    is_word = pc.binary_length(values).to_numpy() > 0
    return list_array(
        sizes_to_offsets(is_word)[tokens.offsets.to_numpy()], values.filter(is_word)
    )
