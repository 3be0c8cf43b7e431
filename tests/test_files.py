"""Tests for NDJSON I/O, exports and legacy Parquet imports. The corrupt files are synthetic."""

import gzip
import json
import math
import random
import re
import zlib
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, substring_index

from filmstrata.model import DIM_MOVIE, FACT_RATING
from filmstrata.plans import archive, archive_sql, export, export_sql
from filmstrata.session import session_settings, create_metadata_df
from filmstrata.sources.gzip_stream import BLOCK_BYTES, decompress_gzip
from filmstrata.sources.legacy import import_table
from filmstrata.sources.ndjson import (
    NdjsonScan,
    to_json_lines,
    write_ndjson,
    write_rotated,
)
from tests.support import read_gzip_lines, collect_sorted, run_sql


def to_gzip_ndjson(*records) -> bytes:
    return gzip.compress(
        "".join(json.dumps(record) + "\n" for record in records).encode()
    )


def test_ndjson_is_compact_preserves_nulls_and_round_trips(spark, tmp_path):
    schema = "id bigint, title string, rating decimal(2,1), at timestamp_ntz"
    rows = [
        (2**53 + 1, "Féerie 🏮\n", Decimal("4.0"), datetime(2024, 3, 10, 2, 30)),
        (None, None, None, None),
    ]
    write_ndjson(create_metadata_df(spark, rows, schema), str(tmp_path / "out"))
    assert sorted(read_gzip_lines(tmp_path)) == [
        '{"id":9007199254740993,"title":"Féerie 🏮\\n","rating":"4.0","at":"2024-03-10T02:30:00Z"}',
        '{"id":null,"title":null,"rating":null,"at":null}',
    ]
    assert (
        collect_sorted(
            NdjsonScan(spark, [str(tmp_path / "out")], schema)
            .records()
            .drop("file_path")
        )
        == rows
    )


def test_computed_line_size_matches_serialized_length(spark):
    schema = "id bigint, tags array<string>, rating decimal(2,1), at timestamp_ntz, raw string"
    rows = [
        (-7, ['é"\n', None], Decimal("-0.5"), datetime(1, 1, 1), "[1e400]"),
        (2**62, [], Decimal("4.0"), datetime(2024, 3, 10, 2, 30, 0, 100), None),
        (None,) * 5,
    ]
    for embedded in (None, "raw"):
        for line, size in to_json_lines(
            create_metadata_df(spark, rows, schema), embedded=embedded
        ).collect():
            assert size == len(line) + 1 and json.loads(line)


def test_max_file_size_is_respected_when_long_rows_follow_short_rows(spark, tmp_path):
    df = spark.range(3000, numPartitions=1).withColumn(
        "text", expr("repeat('é', if(id < 2900, 0, id % 9 * 300))")
    )
    write_ndjson(df, str(tmp_path / "out"), max_file_size=10_000)
    files = [
        gzip.decompress(path.read_bytes()).decode().splitlines(True)
        for path in tmp_path.rglob("*.ndjson.gz")
    ]
    assert all(lines and len("".join(lines[:-1])) < 10_000 for lines in files)
    assert sorted(json.loads(line)["id"] for lines in files for line in lines) == list(
        range(3000)
    )
    assert (
        len(files)
        <= 1 + 2 * sum(len(line) for lines in files for line in lines) / 10_000
    )


def test_partitioned_write_preserves_input_order_without_sorting(spark, tmp_path):
    df = spark.range(2000, numPartitions=1).withColumn(
        "run", expr("if(id < 1000, 'z', 'a')")
    )
    with session_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": 0}):
        write_ndjson(df, str(tmp_path / "out"), ["run"], max_file_size=500)
        assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    folders = [tmp_path / "out" / f"run={run}" for run in "za"]
    first_mtime, second_mtime = (
        min(path.stat().st_mtime_ns for path in folder.glob("part-*"))
        for folder in folders
    )
    assert first_mtime < second_mtime
    assert [
        json.loads(line)["id"] for folder in folders for line in read_gzip_lines(folder)
    ] == list(range(2000))


def test_rotation_respects_size_limit_for_variable_length_and_duplicate_lines(
    spark, tmp_path
):
    rng = random.Random(2)
    rows = [("uneven", "é" * rng.choice([0, 3, 50, 900])) for _ in range(120)]
    rows += [("copies", "x")] * 300 + [("one", "")]
    write_rotated(
        create_metadata_df(spark, rows, "run string, text string").coalesce(1),
        str(tmp_path),
        "run",
        lambda size: 700,
    )

    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "run=copies",
        "run=one",
        "run=uneven",
    ]
    for folder in tmp_path.iterdir():
        paths = sorted(folder.glob("part-*"))
        files = [
            gzip.decompress(path.read_bytes()).decode().splitlines(keepends=True)
            for path in paths
        ]
        assert all(
            re.fullmatch(r"part-\d{5}-.*-c\d{3}\.ndjson\.gz", path.name)
            for path in paths
        )
        assert all(lines and len("".join(lines[:-1])) < 700 for lines in files)
        assert (
            len(files)
            <= 1 + 2 * sum(len(line) for lines in files for line in lines) / 700
        )
        written = sorted(json.loads(line)["text"] for lines in files for line in lines)
        assert written == sorted(
            text for run, text in rows if folder.name == f"run={run}"
        )


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
def test_rotated_ratings_are_complete_with_bounded_file_size_and_count(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    written = archive.write_rotated_bronze_files(spark, data_dir).collect()
    assert sorted(row[:2] for row in written) == run_sql(
        data_dir, archive_sql.RATING_LINES
    )

    line_sizes_by_run = defaultdict(lambda: defaultdict(list))
    for run_id, line, file_name in written:
        line_sizes_by_run[run_id][file_name].append(len(line) + 1)
    for files in line_sizes_by_run.values():
        total_size = sum(map(sum, files.values()))
        max_file_size = math.ceil(total_size / 4)
        assert all(sum(sizes[:-1]) < max_file_size for sizes in files.values())
        assert len(files) <= 1 + 2 * total_size / max_file_size


def test_decompress_gzip_detects_truncation_and_corruption_and_allows_multiple_members():
    compressed = gzip.compress(random.Random(1).randbytes(200_000))
    assert (
        len(b"".join(decompress_gzip([compressed[:9], compressed[9:] + compressed])))
        == 400_000
    )
    for corrupt in [
        b"",
        b"plain",
        compressed[:-1],
        compressed + b"junk",
        compressed[:999] + b"!" + compressed[1000:],
    ]:
        with pytest.raises(zlib.error):
            list(decompress_gzip([corrupt]))


def test_decompress_gzip_yields_bounded_blocks():
    sizes = [
        len(block)
        for block in decompress_gzip([gzip.compress(b"{}\n" * 20_000_000, 1)])
    ]
    assert sum(sizes) == 60_000_000 and max(sizes) == BLOCK_BYTES


def test_unreadable_files_are_reported_and_skipped_entirely(spark, tmp_path):
    large_gzip = to_gzip_ndjson(*({"id": number * 7919} for number in range(200_000)))
    (tmp_path / "copies").mkdir()
    contents = {
        "good.ndjson.gz": to_gzip_ndjson({"id": 1}, {"id": None, "extra": 1}),
        "LOUD.NDJSON.GZ": to_gzip_ndjson({"id": 2}),
        "cut.ndjson.gz": large_gzip[: len(large_gzip) // 2],
        "plain.ndjson.gz": b'{"id": 3}\n',
        "malformed.ndjson.gz": gzip.compress(b'{"id": 4}\n{"id": \n'),
        "mistyped.ndjson.gz": to_gzip_ndjson({"id": 5}, {"id": "six"}),
        "manifest.json": b'{"id": 7}',
        "copies/good.ndjson.gz": to_gzip_ndjson({"id": 8}),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    scan = NdjsonScan(spark, [str(tmp_path)], "id bigint")

    report = scan.files(F.sum("id").alias("total"))
    assert collect_sorted(
        report.select(
            substring_index("file_path", "/", -1), "state", "record_count", "total"
        )
    ) == [
        ("LOUD.NDJSON.GZ", "read", 1, 2),
        ("cut.ndjson.gz", "skipped", 0, None),
        ("good.ndjson.gz", "read", 2, 1),
        ("malformed.ndjson.gz", "skipped", 0, None),
        ("mistyped.ndjson.gz", "skipped", 0, None),
        ("plain.ndjson.gz", "skipped", 0, None),
    ]
    assert collect_sorted(scan.records(skip_unreadable=True).select("id")) == [
        (1,),
        (2,),
        (None,),
    ]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        scan.records().collect()


def test_scan_supports_custom_suffixes_and_utc_offsets(spark, tmp_path):
    (tmp_path / "a.jsonl").write_text('{"at": "2024-03-10T04:30:00+02:00"}\n')
    (tmp_path / "b.ndjson.gz").write_bytes(
        to_gzip_ndjson({"at": "2000-01-01T00:00:00Z"})
    )
    scan = NdjsonScan(
        spark, [str(tmp_path)], "at timestamp_ntz, absent int", [".jsonl"]
    )
    assert collect_sorted(scan.records(skip_unreadable=True).drop("file_path")) == [
        (datetime(2024, 3, 10, 2, 30), None)
    ]


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
def test_exported_movie_records_match_reference_sql(spark, request, folder):
    def parse_json_column(rows):
        return [(*row[:-1], json.loads(row[-1])) for row in rows]

    data_dir = request.getfixturevalue(folder)
    exported = collect_sorted(export.export_movie_records(spark, data_dir))
    assert parse_json_column(exported) == parse_json_column(
        run_sql(data_dir, export_sql.MOVIE_RECORDS)
    )


def test_legacy_movie_import_drops_index_and_casts_revenue_to_integer(spark, tmp_path):
    revenues = [0, None, 2**53 - 1, 2**53 + 1, -(2**63)]
    movies = {
        "revenue": revenues,
        "overview": None,
        "release_date": date(1995, 10, 30),
        "title": "Fog",
        "id": range(5),
    }
    pd.DataFrame(movies, index=[9, 3, 4, 8, 1]).to_parquet(tmp_path / "old.parquet")

    imported = import_table(
        spark, DIM_MOVIE, str(tmp_path / "old.parquet"), str(tmp_path / "new")
    )
    assert imported.columns == [*DIM_MOVIE.columns, "revenue_inexact"]
    assert collect_sorted(imported)[0] == (
        0,
        "Fog",
        date(1995, 10, 30),
        None,
        None,
        0,
        False,
    )
    assert [row[-2:] for row in collect_sorted(imported)[1:]] == [
        (None, False),
        (2**53 - 1, False),
        (None, True),
        (None, True),
    ]


def test_legacy_rating_import_casts_to_decimal_and_timestamp_ntz(spark, tmp_path):
    timestamps = pd.to_datetime(["2024-03-10T02:30:00.000001Z"])
    pd.DataFrame(
        {"user_id": 1.0, "movie_id": 2, "rating": 2.3, "timestamp": timestamps}
    ).to_parquet(tmp_path / "old.parquet")
    imported = import_table(
        spark, FACT_RATING, str(tmp_path / "old.parquet"), str(tmp_path / "new")
    )
    assert collect_sorted(imported) == [
        (1, 2, Decimal("2.3"), datetime(2024, 3, 10, 2, 30, 0, 1))
    ]
