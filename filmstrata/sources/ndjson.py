"""Write gzip NDJSON folders as size-limited files, and read them with a declared schema."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    date_part,
    explode_outer,
    floor,
    from_json,
    isnotnull,
    left,
    length,
    lit,
    log2,
    second,
    split,
    struct,
    substring_index,
    to_json,
    trim,
    when,
    year,
)
from pyspark.sql.types import (
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from filmstrata.functions.json_values import ANY_STRING_LENGTH, KEEP_NULLS
from filmstrata.functions.times import format_iso_timestamp, parse_iso_timestamp
from filmstrata.operators.joins import lookup_join
from filmstrata.session import run_concurrently, partitioned_writer, materialize
from filmstrata.sources.files import (
    HadoopFileSystem,
    create_empty_table,
    partition_folder,
)
from filmstrata.sources.gzip_stream import (
    PASSTHROUGH_READ_OPTIONS,
    decompress_to_blocks,
)

# Maximum uncompressed file size, in characters. Gzip is not splittable, so one task must read the whole file.
MAX_FILE_SIZE = 128 * 1024 * 1024

GZIP_SUFFIXES = (".ndjson.gz", ".json.gz")

# Only Spark's CSV sink supports a custom extension. With control characters (always escaped in JSON) as
# separator and quote, it writes each line unchanged. The default gzip level would make writes about 40% slower.
_LINE_WRITE_OPTIONS = {
    "extension": "ndjson",
    "sep": "\x01",
    "quote": "\x02",
    "escape": "\x02",
    "compression": "gzip",
    "zlib.compress.level": "THREE",
}
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_FILES_PER_TASK = 4
_RUNS_AT_ONCE = 8


class LineSizeBucket(NamedTuple):
    """A line size histogram bucket: the size of its ``longest`` line, the line count and the total ``size``."""

    longest: int
    lines: int
    size: int


def serialize_columns(df: DataFrame, names: Sequence[str]) -> list[Column]:
    """Serialize columns for the lake: decimals as strings to preserve precision, and timestamps as ISO UTC."""
    serializers = {
        DecimalType: lambda value: value.cast("string"),
        TimestampNTZType: format_iso_timestamp,
    }
    types = {field.name: type(field.dataType) for field in df.schema}
    return [
        serializers.get(types[name], lambda value: value)(col(name)).alias(name)
        for name in names
    ]


def to_json_lines(
    df: DataFrame, partition_by: Sequence[str] = (), embedded: str | None = None
) -> DataFrame:
    """Return the ``partition_by`` columns, the rest as a compact JSON ``line``, and its ``size`` with the newline.

    Null fields are kept and non-ASCII text is not escaped. The ``embedded`` column holds JSON text, which is
    appended unchanged as the last field. The size is computed from the columns without building the line.
    """
    fields = [
        field for field in df.schema if field.name not in (*partition_by, embedded)
    ]
    line = to_json(
        struct(*serialize_columns(df, [field.name for field in fields])), KEEP_NULLS
    )
    size = sum(
        (len(field.name) + len('"":,') + _serialized_size(field) for field in fields),
        lit(2).cast("bigint"),
    )
    if embedded:
        suffix = concat(lit(f',"{embedded}":'), coalesce(embedded, lit("null")))
        line = concat(left(line, size - 2), suffix, lit("}"))
        size = size + length(suffix)
    return df.select(*partition_by, line.alias("line"), size.alias("size"))


def _serialized_size(field: StructField) -> Column:
    value = col(field.name)
    if isinstance(field.dataType, IntegralType | DecimalType):
        size = length(value.cast("string")) + 2 * isinstance(
            field.dataType, DecimalType
        )
    elif isinstance(field.dataType, TimestampNTZType):
        is_fixed_width = (date_part(lit("SECOND"), value) == second(value)) & year(
            value
        ).between(1, 9999)
        size = (
            when(is_fixed_width, len("2024-03-09T18:05:00Z")).otherwise(
                length(format_iso_timestamp(value))
            )
            + 2
        )
    else:
        size = length(to_json(array(value), KEEP_NULLS)) - 2
    return coalesce(size, lit(len("null")))


def write_ndjson(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    max_file_size: int = MAX_FILE_SIZE,
    embedded: str | None = None,
) -> None:
    """Write `json_lines` as numbered ``part-*.ndjson.gz`` files into a new folder, without a shuffle.

    Each file less its last line is below ``max_file_size`` characters, in whatever order long and
    short lines come. No rows give no file. ``rows`` is read twice, so it should be a stored table.
    """
    if HadoopFileSystem(df.sparkSession).exists(folder):
        raise FileExistsError(folder)
    HadoopFileSystem(df.sparkSession).make_folder(folder)
    lines_df = to_json_lines(df, partition_by, embedded)
    _write_lines(
        lines_df,
        folder,
        partition_by,
        [LineSizeBucket(*row) for row in _compute_size_histogram(lines_df)],
        max_file_size,
    )


def write_rotated(
    df: DataFrame,
    folder: str,
    partition_col: str,
    get_max_file_size: Callable[[int], int],
) -> list[str]:
    """Like `write_ndjson`, but coalesce each ``partition_col`` value into its own folder with its own file size limit.

    ``get_max_file_size`` maps a partition's total size in characters to that limit. Returns the folder paths.
    """
    lines_df = to_json_lines(df, [partition_col])
    buckets_by_partition: dict[object, list[LineSizeBucket]] = {}
    for value, *bucket_stats in _compute_size_histogram(lines_df, partition_col):
        buckets_by_partition.setdefault(value, []).append(LineSizeBucket(*bucket_stats))

    def write_partition(value: object) -> str:
        size = sum(bucket.size for bucket in buckets_by_partition[value])
        path = f"{folder}/{partition_folder(partition_col, value)}"
        max_file_size = get_max_file_size(size)
        partition_df = lines_df.filter(col(partition_col).eqNullSafe(value)).coalesce(
            math.ceil(size / max_file_size / _FILES_PER_TASK)
        )
        _write_lines(partition_df, path, (), buckets_by_partition[value], max_file_size)
        return path

    return sorted(
        run_concurrently(
            df.sparkSession, write_partition, list(buckets_by_partition), _RUNS_AT_ONCE
        )
    )


def _compute_size_histogram(lines_df: DataFrame, *keys: str) -> list[tuple]:
    """Compute a log-scale histogram of line sizes, with four buckets per doubling."""
    grouped = lines_df.groupBy(*keys, floor(4 * log2("size")).alias("grade"))
    return grouped.agg(F.max("size"), count("*"), F.sum("size")).drop("grade").collect()


def _write_lines(
    lines_df: DataFrame,
    folder: str,
    partition_by: Sequence[str],
    buckets: Iterable[LineSizeBucket],
    max_file_size: int,
) -> None:
    """Write each line size tier separately, because Spark can only limit files by record count."""
    tiers = list(
        _group_buckets_into_tiers(sorted(buckets, reverse=True), max_file_size)
    )
    for tier, next_tier_max in zip(
        tiers, [*(next_tier[0].longest for next_tier in tiers[1:]), 0]
    ):
        tier_df = (
            lines_df
            if len(tiers) == 1
            else lines_df.filter(
                col("size").between(next_tier_max + 1, tier[0].longest)
            )
        )
        writer = partitioned_writer(
            tier_df.select(*partition_by, "line"), partition_by
        ).mode("append")
        writer.options(
            **_LINE_WRITE_OPTIONS,
            maxRecordsPerFile=_lines_per_file(tier, max_file_size),
        ).csv(folder)


def _group_buckets_into_tiers(
    buckets_desc: list[LineSizeBucket], max_file_size: int
) -> Iterator[list[LineSizeBucket]]:
    """Greedily group buckets into tiers that fit in one file or keep files at least half full. One usually suffices."""

    def is_valid_tier(tier: list[LineSizeBucket]) -> bool:
        line_count = sum(bucket.lines for bucket in tier)
        lines_per_file = _lines_per_file(tier, max_file_size)
        return (
            len(tier) == 1
            or lines_per_file >= line_count
            or 2 * lines_per_file * sum(bucket.size for bucket in tier)
            >= max_file_size * line_count
        )

    while buckets_desc:
        end = max(
            end
            for end in range(1, len(buckets_desc) + 1)
            if is_valid_tier(buckets_desc[:end])
        )
        yield buckets_desc[:end]
        buckets_desc = buckets_desc[end:]


def _lines_per_file(buckets_desc: list[LineSizeBucket], max_file_size: int) -> int:
    """Return one more than the number of lines that stay below ``max_file_size`` in the worst case (longest first)."""
    line_count, remaining_size = 1, max_file_size - 1
    for bucket in buckets_desc:
        if bucket.size > remaining_size:
            return line_count + remaining_size // bucket.longest
        line_count = line_count + bucket.lines
        remaining_size = remaining_size - bucket.size
    return line_count


@dataclass(frozen=True)
class NdjsonScan:
    """A non-recursive scan of the files in ``folders`` that end in one of ``suffixes`` (case-insensitive).

    Fields are matched to ``schema`` by name: missing fields are null and extra fields are never parsed.
    ``partitions`` declares the ``name=value`` folders between ``base`` and the files as partition columns.
    """

    spark: SparkSession
    folders: Sequence[str]
    schema: str
    suffixes: Sequence[str] = GZIP_SUFFIXES
    partitions: str | None = None
    base: str | None = None

    def records(self, skip_unreadable: bool = False) -> DataFrame:
        """Read all records, each with its ``file_path``.

        An unreadable file fails the job, or is skipped entirely if ``skip_unreadable`` is set.
        """
        if not skip_unreadable:
            return self._parse(mode="FAILFAST")
        skipped_df = materialize(
            self.files().filter("state = 'skipped'").select("file_path"),
            "skipped-files",
        )
        return lookup_join(
            self._parse(ignoreCorruptFiles="true"),
            skipped_df,
            ["file_path"],
            "left_anti",
        )

    def lines(self) -> DataFrame:
        """Read the non-blank lines, unparsed, as ``value``."""
        return (
            self._load("text", StructType().add("value", "string"))
            .drop("file_size")
            .filter(trim("value") != "")
        )

    def files(self, *aggregates: Column) -> DataFrame:
        """Return one row per file with its ``state`` ("read" or "skipped"), ``record_count`` and the given aggregates.

        A file is skipped if its gzip stream is corrupt or a line does not match the schema. By itself,
        Spark would return the first lines of a truncated file and silently drop the rest. Each file
        is read and decompressed once, as a stream.
        """
        raw_df = self._load(
            "text", StructType().add("value", "string"), **PASSTHROUGH_READ_OPTIONS
        )
        blocks_df = decompress_to_blocks(
            raw_df.select("file_path", "file_size", col("value").cast("binary"))
        )
        lines_df = blocks_df.select(
            "file_path", "is_damaged", explode_outer(split("text", "\n")).alias("line")
        )
        line = when(trim("line", lit(" \t\r")) != "", col("line"))
        # The JSON source validates only the fields that a query uses; from_json with options validates all of them.
        options = {"columnNameOfCorruptRecord": "_raw", **ANY_STRING_LENGTH}
        parsed_df = lines_df.withColumn(
            "record",
            from_json(line, self._stored_schema().add("_raw", "string"), options),
        )
        parsed_df = parsed_df.filter(col("is_damaged") | line.isNotNull()).select(
            "file_path", "is_damaged", "record.*"
        )
        is_corrupt = bool_or(col("is_damaged") | isnotnull("_raw")).alias("_is_bad")
        stats_df = (
            self._typed(parsed_df)
            .groupBy("file_path")
            .agg(is_corrupt, count("*").alias("record_count"), *aggregates)
        )

        is_readable = ~col("_is_bad").eqNullSafe(True)
        return (
            self._load("binaryFile", StructType.fromDDL(_FILE_SCHEMA))
            .drop("path", "modificationTime", "length", "content", "file_size")
            .join(stats_df, "file_path", "left")
            .withColumn("state", when(is_readable, "read").otherwise("skipped"))
            .withColumns(
                {name: when(is_readable, col(name)) for name in stats_df.columns[2:]}
            )
            .fillna(0, ["record_count"])
            .drop("_is_bad")
        )

    def _time_fields(self) -> list[str]:
        return [
            field.name
            for field in StructType.fromDDL(self.schema)
            if isinstance(field.dataType, TimestampNTZType)
        ]

    def _stored_schema(self) -> StructType:
        """Return the schema with timestamps as strings, since Spark rejects a time zone in a timestamp_ntz value."""
        timestamp_cols = self._time_fields()
        schema = StructType.fromDDL(self.schema)
        return StructType(
            [
                (
                    StructField(field.name, StringType())
                    if field.name in timestamp_cols
                    else field
                )
                for field in schema
            ]
        )

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: _parse_timestamp(col(name)) for name in self._time_fields()}
        )

    def _parse(self, **options: str) -> DataFrame:
        return self._typed(
            self._load(
                "json", self._stored_schema(), **ANY_STRING_LENGTH, **options
            ).drop("file_size")
        )

    def _load(self, file_format: str, schema: StructType, **options: str) -> DataFrame:
        partition_fields = (
            StructType.fromDDL(self.partitions).fields if self.partitions else []
        )
        schema = StructType([*schema, *partition_fields])
        if not self.folders:
            return create_empty_table(
                self.spark,
                schema.add("file_path", "string").add("file_size", "long").toDDL(),
            )
        suffix_globs = [
            "".join(f"[{char.lower()}{char.upper()}]" for char in suffix)
            for suffix in self.suffixes
        ]
        options["pathGlobFilter"] = f"*{{{','.join(suffix_globs)}}}"
        if self.base:
            options["basePath"] = self.base
        df = self.spark.read.load(list(self.folders), file_format, schema, **options)
        path = col("_metadata.file_path")
        if partition_fields:
            df = df.filter(
                substring_index(path, "/", -2).startswith(
                    f"{partition_fields[-1].name}="
                )
            )
        return df.withColumns(
            {"file_path": path, "file_size": col("_metadata.file_size")}
        )


def _parse_timestamp(text: Column) -> Column:
    return coalesce(
        when(text.endswith("Z"), text.try_cast("timestamp_ntz")),
        parse_iso_timestamp(text),
    )
