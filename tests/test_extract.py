"""Tests for the extract step on captured API pages. The malformed responses are synthetic."""

import gzip
import json
import uuid
from datetime import UTC, date, datetime

import pytest

from filmstrata.model import GENRES
from filmstrata.plans import extract_sql
from filmstrata.plans.extract import extract, extract_paged_records
from filmstrata.plans.replay import replay, replay_outcomes, replay_quarantine
from filmstrata.sources.lake import Lake
from filmstrata.sources.pages import read_pages
from filmstrata.sources.runs import Run, new_run_id, select_snapshot_runs
from tests.support import (
    Fetch,
    make_run_fetches,
    make_fetch_table,
    read_gzip_lines,
    make_page_body,
    collect_sorted,
    run_sql,
)


def read_run_files(folder):
    return {
        path: path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file() and "run_id=" in str(path)
    }


def test_valid_page_requires_complete_json_object_with_data_array(spark):
    valid_body = '{"data": [1, 2]}'
    bodies = [
        valid_body,
        f" {valid_body}\n",
        '{"data": 5, "data": []}',
        valid_body[:-1],
        valid_body + "}",
        valid_body + valid_body,
        f"{valid_body},{valid_body}",
        f"{valid_body}]",
    ]
    bodies += [
        f"[{valid_body}]",
        "{'data': []}",
        '{"data": null}',
        '{"data": "[]"}',
        '{"Data": []}',
        "",
        None,
    ]
    fetches = [
        Fetch(index, page_offset=index, body=body) for index, body in enumerate(bodies)
    ]
    pages = read_pages(
        make_fetch_table(
            spark,
            [*fetches, Fetch(99, page_offset=99, http_status=503, body=valid_body)],
        )
    )
    assert collect_sorted(pages.select("page_offset", "record_count").dropna()) == [
        (0, 2),
        (1, 2),
        (2, 0),
    ]


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_paged_records_preserve_json_values(spark, request, folder):
    def parse_json_column(rows):
        return [(*row[:-1], json.loads(row[-1])) for row in rows]

    data_dir = request.getfixturevalue(folder)
    records = collect_sorted(extract_paged_records(spark, data_dir))
    assert parse_json_column(records) == parse_json_column(
        run_sql(data_dir, extract_sql.PAGED_RECORDS)
    )


def test_extract_writes_bronze_quarantine_and_manifests(spark, tmp_path):
    movies = [
        {"id": "1", "title": "Féerie", "genres": [{"id": 1, "name": "Noir"}], "z": 1},
        {"id": 0, "genres": [], "Z": None},
    ]
    lake = Lake(spark, str(tmp_path))
    extract(
        make_fetch_table(spark, make_run_fetches("007", genres=[], movies=movies)), lake
    )

    run_partition = "date=2025-06-01/run_id=007"
    assert read_gzip_lines(tmp_path / "bronze/movies" / run_partition) == [
        '{"id":1,"title":"Féerie","release_date":null,"original_language":null,"overview":null,"revenue":null,'
        '"genres":[{"id":1,"name":"Noir"}],"fetch_id":11,"page_position":0}'
    ]
    assert read_gzip_lines(tmp_path / "bronze/ratings" / run_partition) == [
        '{"user_id":1,"movie_id":1,"rating":"4.5","timestamp":"1970-01-02T00:00:00Z","fetch_id":12,"page_position":0}'
    ]
    assert list(
        map(json.loads, read_gzip_lines(tmp_path / "quarantine/movies" / run_partition))
    ) == [
        {
            "endpoint": "/api/v1/movies",
            "retrieved_at": "2025-06-01T02:00:00Z",
            "record": movies[1],
            "validation_errors": [
                {
                    "field_path": "id",
                    "error": "greater_than",
                    "message": "must be above 0",
                    "value_json": "0",
                },
                {
                    "field_path": "title",
                    "error": "missing",
                    "message": "is required",
                    "value_json": None,
                },
            ],
            "fetch_id": 11,
            "page_position": 1,
        }
    ]
    assert json.loads(
        (tmp_path / "bronze/movies" / run_partition / "manifest.json").read_text()
    ) == {
        "run_id": "007",
        "dataset": "movies",
        "layer": "bronze",
        "endpoint": "/api/v1/movies",
        "snapshot_date": "2025-06-01",
        "started_at": "2025-06-01T02:00:00",
        "finished_at": "2025-06-01T02:00:00",
        "status": "partial",
        "records_valid": 1,
        "records_invalid": 1,
        "unexpected_fields": ["Z", "z"],
        "schema_version": 1,
    }
    assert (
        len(list(tmp_path.rglob("part-*")))
        == len(list(tmp_path.rglob("part-*.ndjson.gz")))
        == 3
    )
    assert (tmp_path / "bronze/genres" / run_partition / "manifest.json").exists()
    assert lake.bronze.runs() == [Run("007", date(2025, 6, 1), "partial")]


def test_failed_run_is_resumable_and_finished_runs_are_immutable(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    extract(make_fetch_table(spark, make_run_fetches("run-1")), lake)
    first_run_files = read_run_files(tmp_path)

    interrupted_fetches = [
        *make_run_fetches("run-1"),
        *make_run_fetches("run-2"),
        Fetch(2, "run-2", page_offset=1, http_status=503),
    ]
    extract(make_fetch_table(spark, interrupted_fetches), lake)
    assert [run.status for run in lake.bronze.runs()] == ["success", "failed"]

    retry_fetch = Fetch(
        3,
        "run-2",
        page_offset=1,
        body=make_page_body([{"id": 2, "name": "B"}], total=2),
    )
    extract(make_fetch_table(spark, [*interrupted_fetches, retry_fetch]), lake)
    assert [run.status for run in lake.bronze.runs()] == ["success", "success"]
    stored = lake.bronze.read(GENRES, lake.bronze.runs())
    assert collect_sorted(stored.select("run_id", "id")) == [
        ("run-1", 1),
        ("run-2", 1),
        ("run-2", 2),
    ]
    assert first_run_files.items() <= read_run_files(tmp_path).items()


def test_run_missing_records_or_collection_does_not_replace_snapshot(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    incomplete_fetches = make_run_fetches("run-3")
    incomplete_fetches[2] = incomplete_fetches[2]._replace(
        body=make_page_body([], total=5000)
    )
    extract(
        make_fetch_table(
            spark,
            [
                *make_run_fetches("run-1"),
                make_run_fetches("run-2")[0],
                *incomplete_fetches,
            ],
        ),
        lake,
    )
    assert [run.status for run in lake.bronze.runs()] == ["success", "failed", "failed"]
    assert [run.run_id for run in select_snapshot_runs(lake.bronze.runs())] == ["run-1"]


def test_bronze_files_respect_lake_max_file_size(spark, tmp_path):
    genres = [{"id": genre_id, "name": "Noir"} for genre_id in range(1, 200)]
    extract(
        make_fetch_table(spark, make_run_fetches(genres=genres)[:1]),
        Lake(spark, str(tmp_path), max_file_size=2000),
    )
    files = [
        gzip.decompress(path.read_bytes()).splitlines(keepends=True)
        for path in tmp_path.rglob("part-*")
    ]
    assert sum(map(len, files)) == len(genres) and all(
        len(b"".join(lines[:-1])) < 2000 for lines in files
    )


def test_replay_recovers_newly_valid_records_idempotently_and_preserves_original_run(
    spark, tmp_path
):
    long_name_genre = {"id": 7, "name": "n" * 50}
    rating = {"movie_id": 2, "rating": 4, "timestamp": 5}
    collections = {
        "genres": [long_name_genre, {"id": 8, "name": "n" * 51}, 5],
        "movies": [
            {
                "id": 3,
                "title": "Fog",
                "release_date": "1995-10-30",
                "genres": [long_name_genre],
            },
            {"genres": [{}]},
        ],
        "ratings": [
            rating | {"userId": "1"},
            rating | {"userId": 1, "user_id": None},
            rating | {"user_id": 9},
        ],
    }
    lake = Lake(spark, str(tmp_path))
    extract(make_fetch_table(spark, make_run_fetches(**collections)), lake)
    runs = lake.bronze.runs()
    original_files = read_run_files(tmp_path)
    for _ in range(2):
        assert [
            (manifest.schema_version, manifest.records_valid)
            for manifest in replay(lake, runs)
        ] == [(2, 1)] * 3

    assert (
        original_files.items() <= read_run_files(tmp_path).items()
        and lake.bronze.runs() == runs
    )
    assert collect_sorted(
        replay_outcomes(lake, runs)
        .filter("run_id = 'run-1'")
        .drop("run_id", "dataset", "message")
    ) == [
        (10, 0, "recovered", "7", None, None, None),
        (10, 1, "kept", None, "name", "string_too_long", json.dumps("n" * 51)),
        (10, 2, "kept", None, "record", "wrong_type", "5"),
        (11, 0, "recovered", "3", None, None, None),
        (11, 1, "kept", None, "genres.0.id", "missing", None),
        (12, 0, "recovered", "1:2", None, None, None),
        (12, 1, "kept", None, "user_id", "wrong_type", "null"),
    ]


@pytest.mark.parametrize("folder", ["small_dir", "empty_dir"])
def test_every_quarantined_record_is_replayed(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    statements = extract_sql.INVALID_CATALOG_FIELDS, extract_sql.INVALID_RATING_FIELDS
    invalid_fields = [run_sql(data_dir, statement) for statement in statements]
    outcomes = replay_quarantine(spark, data_dir).collect()
    assert sorted(row[:2] for row in outcomes) == sorted(
        {row[:2] for rows in invalid_fields for row in rows}
    )
    assert all(bool(row.row_key) != bool(row.message) for row in outcomes)


def test_run_ids_sort_by_start_time():
    run_ids = [
        new_run_id(datetime(2025, 6, 1, 0, 0, second, tzinfo=UTC))
        for second in range(20)
    ]
    assert run_ids == sorted(set(run_ids))
    assert uuid.UUID(run_ids[0]).version == 7


def test_snapshot_uses_latest_finished_run_per_day():
    first_day = date(2025, 1, 1)
    second_day = date(2025, 1, 2)
    runs = [
        Run("d", first_day, "failed"),
        Run("c", first_day, "partial"),
        Run("b", first_day, "success"),
        Run("a", second_day, "success"),
    ]
    assert [run.run_id for run in select_snapshot_runs(runs)] == ["c", "a"]
