"""Tests for the clean step using manually built bronze directories. The corrupt file is synthetic."""

import gzip
import json
from datetime import date, datetime
from pathlib import Path

import pytest

from filmstrata.model import BRIDGE_MOVIE_GENRE, DIM_GENRE, DIM_MOVIE, FACT_RATING
from filmstrata.plans.clean import clean
from filmstrata.sources.lake import Lake, Manifest, UnfinishedRunError
from filmstrata.sources.runs import Run
from tests.support import collect_sorted

MONDAY = date(2025, 6, 2)
TUESDAY = date(2025, 6, 3)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path))


def store(lake, run, dataset, *record_batches, with_manifest=True):
    """Write one bronze part file per list of records, without ordering metadata."""
    dataset_dir = Path(lake.bronze.folder(dataset, run))
    dataset_dir.mkdir(parents=True)
    for index, records in enumerate(record_batches):
        (dataset_dir / f"part-{index:04d}.ndjson.gz").write_bytes(
            gzip.compress("\n".join(map(json.dumps, records)).encode())
        )
    if with_manifest:
        counts = sum(map(len, record_batches)), 0
        lake.bronze.write_manifest(
            Manifest(
                run.run_id,
                dataset,
                "",
                run.snapshot_date,
                datetime.min,
                None,
                run.status,
                *counts,
            )
        )
    lake.bronze.record_run(run)
    return dataset_dir


def test_movie_deduplication_keeps_first_record_by_file_and_line(lake):
    later_records = [
        {"id": i % 3, "title": "later" * i, "genres": [{"id": 9}]} for i in range(300)
    ]
    first_records = [
        {"id": 1, "title": "first", "release_date": "1987"},
        {"id": 1, "title": "second"},
    ]
    store(
        lake,
        Run("a", MONDAY, "success"),
        "movies",
        first_records,
        [{"id": 2, "genres": [None, {"id": 5}, {"id": 5}]}, *later_records],
    )
    clean(lake.bronze, lake.silver)
    movies_df = lake.silver.read(DIM_MOVIE, [MONDAY]).select(
        "id", "title", "release_date"
    )
    assert collect_sorted(movies_df) == [
        (0, "", None),
        (1, "first", None),
        (2, None, None),
    ]
    assert collect_sorted(lake.silver.read(BRIDGE_MOVIE_GENRE, [MONDAY])) == [
        (MONDAY, 0, 9),
        (MONDAY, 2, 5),
    ]


def test_rerun_overwrites_only_its_date_partitions_even_when_empty(spark, lake):
    store(lake, Run("a", MONDAY, "success"), "genres", [{"id": 1, "name": "A"}])
    store(lake, Run("b", TUESDAY, "success"), "genres", [{"id": 2, "name": "B"}])
    clean(lake.bronze, lake.silver)
    empty_run = Run("c", TUESDAY, "partial")
    store(lake, empty_run, "genres")

    assert [result[2:] for result in clean(lake.bronze, lake.silver, [empty_run])] == [
        (0, 0)
    ] * 4
    assert collect_sorted(lake.silver.read(DIM_GENRE, [MONDAY, TUESDAY])) == [
        (MONDAY, 1, "A")
    ]
    replaced_df = spark.read.parquet(
        f"{lake.silver.root}/_replaced/*/dim_genre/date={TUESDAY}"
    )
    assert collect_sorted(replaced_df) == [(2, "B")]
    assert [snapshot.run_id for snapshot in lake.silver.snapshots()] == ["a", "c"]
    assert (
        spark.read.parquet(f"{lake.silver.root}/fact_rating/date={TUESDAY}").columns
        == FACT_RATING.columns
    )


def test_missing_manifest_raises_unfinished_run_error(lake):
    store(
        lake,
        Run("a", MONDAY, "success"),
        "genres",
        [{"id": 1, "name": "A"}],
        with_manifest=False,
    )
    with pytest.raises(UnfinishedRunError):
        clean(lake.bronze, lake.silver)
    assert lake.silver.snapshots() == []


@pytest.mark.parametrize(
    "content", [b"not gzip", gzip.compress(b"")], ids=["damaged", "emptied"]
)
def test_fails_on_missing_records_unless_skip_unreadable_is_set(lake, caplog, content):
    dataset_dir = store(
        lake,
        Run("a", MONDAY, "success"),
        "genres",
        [{"id": 1, "name": "A"}],
        [{"id": 2, "name": "B"}],
    )
    (dataset_dir / "part-0001.ndjson.gz").write_bytes(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE|manifest promises 2"):
        clean(lake.bronze, lake.silver)
    assert lake.silver.snapshots() == []

    assert clean(lake.bronze, lake.silver, skip_unreadable=True)[0] == (
        MONDAY,
        "dim_genre",
        1,
        1,
    )
    assert "has 1 readable genres" in caplog.text


def test_gzip_ratings_are_scanned_once_without_broadcast_joins(
    spark, lake, monkeypatch, no_broadcast
):
    run = Run("a", MONDAY, "success")
    ratings_scanned = spark.sparkContext.accumulator(0)
    original_read = lake.bronze.read
    ratings = [
        {"user_id": n, "movie_id": n % 2, "rating": "4.0", "timestamp": "2024-01-01"}
        for n in range(50)
    ]
    store(lake, run, "movies", [{"id": 1}])
    store(lake, run, "ratings", ratings)

    def count_ratings(batches):
        for batch in batches:
            ratings_scanned.add(len(batch) * ("rating" in batch.column_names))
            yield batch

    monkeypatch.setattr(
        lake.bronze,
        "read",
        lambda *args: original_read(*args).mapInArrow(
            count_ratings, original_read(*args).schema
        ),
    )
    assert (
        clean(lake.bronze, lake.silver)[-1][2:] == (50, 25)
        and ratings_scanned.value == 50
    )


def test_snapshot_is_unavailable_after_interrupted_overwrite(lake):
    run = Run("a", MONDAY, "success")
    store(lake, run, "genres", [{"id": 1, "name": "A"}])
    clean(lake.bronze, lake.silver)
    with pytest.raises(InterruptedError), lake.silver.replacing([run]):
        raise InterruptedError
    assert lake.silver.snapshot_of(run) is None
