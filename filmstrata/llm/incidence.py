"""Build the sparse document-by-n-gram incidence matrix, pruned to the entries that can link two documents.

The matrix is transposed and transposed back in packed blocks. Each task splits its documents into row
panels and sends each panel's distinct columns to the column blocks. These compute each column's
document frequency and return the columns that occur in more than one row. A column is shuffled once
per panel, so no n-gram becomes a hot key, however many documents contain it.

An entry is one 64-bit integer: 52 bits of the word n-gram's hash, then the row's index in its panel.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length
from pyspark.sql.types import ArrayType, StructType

from filmstrata.llm.batches import (
    binary_array,
    split_batches,
    list_array,
    tokenize_lowercase,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
)
from filmstrata.session import shuffle_partitions

_ROW_BITS = 12
_PANEL_ROWS = 1 << _ROW_BITS
_PANEL_BYTES = 6 << 20
_TEXT_BYTES_PER_COLUMN_BLOCK = 8 << 20
# The odd 64-bit number nearest to 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_MESSAGE_SCHEMA = "block int, panel bigint, entries binary, counts binary"
_ROW_SCHEMA = (
    "row_no bigint, size bigint, signature binary, columns binary, prefix array<bigint>"
)


def build_incidence_matrix(
    docs: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return one matrix row per row of ``docs``, which needs a binary ``text`` and a ``payload`` with a ``key``.

    Each ``payload`` is returned with a unique ``row_no`` and the ``size`` of its n-gram set. A row can
    reach ``threshold`` only if at least that fraction of its columns also occurs in other rows. Such
    candidate rows have their shared ``columns``, packed and sorted, and a ``signature`` that hashes
    those columns and the size. ``prefix`` lists the rarest columns for prefix filtering: enough that
    the prefixes of any two linked rows must overlap.
    """
    num_partitions = shuffle_partitions(docs.sparkSession)
    payload_type = docs.schema["payload"].dataType
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_blocks = num_partitions * max(
        1, math.ceil(text_bytes / _TEXT_BYTES_PER_COLUMN_BLOCK / num_partitions)
    )
    message_schema = (
        StructType.fromDDL(_MESSAGE_SCHEMA)
        .add("sizes", "binary")
        .add("payloads", ArrayType(payload_type))
    )

    def emit_panel_messages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_row_no = TaskContext.get().partitionId() << 36
        for chunk in split_batches(batches, _PANEL_BYTES):
            for start in range(0, len(chunk), _PANEL_ROWS):
                panel = chunk.slice(start, _PANEL_ROWS)
                yield _build_panel_messages(panel, first_row_no, width, num_blocks)
                first_row_no += len(panel)

    # Sort so that a retried task builds the same panels, regardless of input row order.
    requests = (
        docs.select("text", "payload")
        .sortWithinPartitions("payload.key")
        .mapInArrow(emit_panel_messages, message_schema)
    )
    responses = (
        requests.repartitionById(num_partitions, "block")
        .groupBy("block")
        .applyInArrow(_filter_shared_columns, message_schema)
    )
    output_schema = StructType.fromDDL(_ROW_SCHEMA).add("payload", payload_type)
    return responses.groupBy("panel").applyInArrow(
        lambda messages: _assemble_panel_rows(messages, threshold), output_schema
    )


def _build_panel_entries(texts: pa.Array, width: int) -> np.ndarray:
    """Return a panel's distinct entries, sorted by column. A text of fewer than ``width`` words is a single n-gram."""
    words = tokenize_lowercase(texts)
    offsets = words.offsets.to_numpy()
    encoded_words = words.values.dictionary_encode()
    word_hashes = pd.util.hash_array(
        encoded_words.dictionary.to_numpy(zero_copy_only=False), categorize=False
    )
    padded_hashes = np.insert(
        word_hashes[encoded_words.indices.to_numpy()],
        np.repeat(offsets[1:], width - 1),
        0,
    )

    ngram_hashes = np.zeros(len(padded_hashes) - width + 1, np.uint64)
    for shift in range(width):
        ngram_hashes ^= ngram_hashes >> 29
        ngram_hashes += padded_hashes[shift : shift + len(ngram_hashes)]
        ngram_hashes *= _HASH_MULTIPLIER

    word_counts = np.diff(offsets)
    rows = np.arange(len(texts))
    ngram_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    entries = (
        ngram_hashes[concat_ranges(offsets[:-1] + rows * (width - 1), ngram_counts)]
        >> _ROW_BITS
        << _ROW_BITS
    )
    entries |= np.repeat(rows.astype(np.uint64), ngram_counts)
    entries.sort()
    return entries[run_starts(entries)]


def _entry_rows(entries: np.ndarray) -> np.ndarray:
    return (entries & (_PANEL_ROWS - 1)).astype(np.int16)


def _entry_columns(entries: np.ndarray) -> np.ndarray:
    return (entries >> _ROW_BITS).view(np.int64)


def _unpack_binary(
    cells: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary cells into a flat array of values and the offsets of the cells within it."""
    parts = [np.frombuffer(cell.as_buffer(), dtype) for cell in cells]
    return np.concatenate([np.empty(0, dtype), *parts]), sizes_to_offsets(
        np.array([len(part) for part in parts])
    )


def _build_panel_messages(
    panel: pa.RecordBatch, first_row_no: int, width: int, num_blocks: int
) -> pa.RecordBatch:
    """Build one message per column block, with the first entry and row count of each of the panel's columns.

    A final passthrough message holds the panel's remaining entries and its row sizes and payloads.
    It can be sent to any block, which forwards it unchanged.
    """
    entries = _build_panel_entries(panel["text"], width)
    column_starts = run_starts(_entry_columns(entries))
    counts = np.diff(column_starts, append=len(entries)).astype(np.uint32)
    block_ids = ((entries[column_starts] >> 32) * np.uint64(num_blocks) >> 32).astype(
        np.int32
    )
    block_starts = run_starts(block_ids)
    sizes = np.bincount(_entry_rows(entries), minlength=len(panel))
    passthrough_offsets = np.append(np.zeros(len(block_starts) + 1, int), len(panel))
    ordered_entries = np.concatenate(
        (entries[column_starts], np.delete(entries, column_starts))
    )
    return pa.record_batch(
        {
            "block": pa.array(
                np.append(block_ids[block_starts], hash((first_row_no,)) % num_blocks),
                pa.int32(),
            ),
            "panel": np.full(len(block_starts) + 1, first_row_no),
            "entries": binary_array(
                np.append(block_starts, [len(column_starts), len(entries)]),
                ordered_entries,
            ),
            "counts": binary_array(
                np.append(block_starts, [len(column_starts), len(column_starts)]),
                counts,
            ),
            "sizes": binary_array(passthrough_offsets, sizes),
            "payloads": list_array(passthrough_offsets, panel["payload"]),
        }
    )


def _split_messages(messages: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split ``messages`` into column messages and passthrough messages."""
    is_passthrough = np.array([cell.as_buffer().size > 0 for cell in messages["sizes"]])
    return messages.filter(~is_passthrough), messages.filter(is_passthrough)


def _filter_shared_columns(messages: pa.Table) -> pa.Table:
    """Sum one column block's document frequencies across panels and drop columns that occur in only one row."""
    column_messages, passthrough = _split_messages(messages)
    (entries, offsets), (counts, _) = _unpack_binary(
        column_messages["entries"], np.uint64
    ), _unpack_binary(column_messages["counts"], np.uint32)
    column_codes, _ = pd.factorize(_entry_columns(entries))
    doc_freqs = (
        np.bincount(column_codes, counts)
        .clip(max=np.iinfo(np.uint32).max)
        .astype(np.uint32)[column_codes]
    )
    shared_indices = np.flatnonzero(doc_freqs > 1)
    shared_offsets = np.searchsorted(shared_indices, offsets)
    for name, values in (("entries", entries), ("counts", doc_freqs)):
        column_messages = column_messages.set_column(
            column_messages.schema.get_field_index(name),
            name,
            binary_array(shared_offsets, values[shared_indices]),
        )
    return pa.concat_tables(
        [column_messages.filter(np.diff(shared_offsets) > 0), passthrough]
    )


def _assemble_panel_rows(messages: pa.Table, threshold: Fraction) -> pa.Table:
    """Reassemble a panel's rows from the column blocks' responses."""
    responses, passthrough = _split_messages(messages.sort_by("block"))
    first_entries = _unpack_binary(responses["entries"], np.uint64)[0]
    doc_freqs = _unpack_binary(responses["counts"], np.uint32)[0]
    entries = np.sort(
        np.concatenate(
            (first_entries, _unpack_binary(passthrough["entries"], np.uint64)[0])
        )
    )
    sizes = _unpack_binary(passthrough["sizes"], np.int64)[0]

    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    shared_counts = np.bincount(_entry_rows(entries), minlength=len(sizes))
    is_candidate = (shared_counts >= min_overlap) & (sizes > 0)
    entries = entries[is_candidate[_entry_rows(entries)]]
    rows = _entry_rows(entries)
    columns = _entry_columns(entries)
    entry_freqs = doc_freqs[np.searchsorted(_entry_columns(first_entries), columns)]

    offsets = sizes_to_offsets(shared_counts * is_candidate)
    prefix_sizes = (shared_counts - min_overlap + 1) * is_candidate
    columns_by_freq = columns[np.lexsort((entry_freqs, rows))]
    packed_columns = binary_array(offsets, columns[np.argsort(rows, kind="stable")])
    signatures = [
        (
            hashlib.blake2b(cell + size.tobytes(), digest_size=16).digest()
            if cell
            else None
        )
        for cell, size in zip(packed_columns.to_pylist(), sizes)
    ]
    return pa.table(
        {
            "row_no": passthrough["panel"][0].as_py() + np.arange(len(sizes)),
            "size": sizes,
            "signature": pa.array(signatures, pa.binary()),
            "columns": packed_columns,
            "prefix": list_array(
                sizes_to_offsets(prefix_sizes),
                columns_by_freq[concat_ranges(offsets[:-1], prefix_sizes)],
            ),
            "payload": passthrough["payloads"][0].values,
        }
    )
