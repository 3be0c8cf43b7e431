"""Streaming gzip decompression with detection of corrupt or truncated files."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from filmstrata.session import register_pickle_by_value

# These options make Spark's text source return a gzip file's raw bytes, split on line feeds, on any
# file system. Spark's bundled Hadoop client reads the second option under its shaded name.
PASSTHROUGH_READ_OPTIONS = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": ".gz",
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".gz",
    "lineSep": "\n",
}

BLOCK_BYTES = 1 << 20


def decompress_to_blocks(raw_df: DataFrame) -> DataFrame:
    """Decompress a `PASSTHROUGH_READ_OPTIONS` scan into blocks of complete lines.

    Expects ``file_path``, ``file_size`` and binary ``value`` columns. Each block's ``text`` is limited to
    about `BLOCK_BYTES` plus one line, regardless of file size. A corrupt or truncated gzip file produces
    a final row with ``is_damaged`` set. Files with other extensions pass through without decompression.
    """
    register_pickle_by_value(__name__)
    return raw_df.mapInArrow(
        _decompress_files, "file_path string, text string, is_damaged boolean"
    )


def decompress_gzip(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress all members of a gzip stream in bounded chunks. Raise `zlib.error` if it is corrupt or truncated."""
    decompressor = zlib.decompressobj(wbits=31)
    for pending in chunks:
        while pending:
            if decompressor.eof:
                decompressor = zlib.decompressobj(wbits=31)
            yield decompressor.decompress(pending, BLOCK_BYTES)
            pending = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    if not decompressor.eof:
        raise zlib.error("the stream is cut off")


def _decompress_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_record_batch(path: str, text: bytes | None) -> pa.RecordBatch:
        text_array = pa.array([text], pa.binary()).view(pa.string())
        return pa.record_batch(
            {"file_path": [path], "text": text_array, "is_damaged": [text is None]}
        )

    for (path, size), file_chunks in groupby(
        _iter_file_chunks(batches), key=lambda item: item[0]
    ):
        chunks = (chunk for _, chunk in file_chunks)
        try:
            for text in _align_to_lines(
                decompress_gzip(_limit_bytes(size, chunks))
                if path.lower().endswith(".gz")
                else chunks
            ):
                yield build_record_batch(path, text)
        except zlib.error:
            yield build_record_batch(path, None)


def _iter_file_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], bytes]]:
    """Yield ((path, size), chunk) pairs for each file, restoring the line feeds stripped by the text source."""
    for batch in batches:
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch["file_path"]).run_ends.to_pylist()]
        ):
            file_key = (
                batch["file_path"][start].as_py(),
                batch["file_size"][start].as_py(),
            )
            content = b"\n".join([*batch["value"][start:end].to_pylist(), b""])
            for offset in range(0, len(content), BLOCK_BYTES):
                yield file_key, content[offset : offset + BLOCK_BYTES]


def _limit_bytes(remaining_bytes: int, chunks: Iterable[bytes]) -> Iterator[bytes]:
    for chunk in chunks:
        yield chunk[:remaining_bytes]
        remaining_bytes = max(remaining_bytes - len(chunk), 0)


def _align_to_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    line_buffer: list[bytes] = []
    for chunk in chunks:
        lines, line_feed, remainder = chunk.rpartition(b"\n")
        if line_feed:
            yield b"".join([*line_buffer, lines])
            line_buffer.clear()
        line_buffer.append(remainder)
    yield b"".join(line_buffer)
