"""Tests for streaming jobs with crashes, late data and many micro-batches. Invalid records are synthetic."""

from dataclasses import replace
from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from filmstrata.model import FACT_RATING, GENRES
from filmstrata.session import create_metadata_df
from filmstrata.sources.pages import FETCH_SCHEMA
from filmstrata.sources.tables import read_table, read_tables, table_path
from filmstrata.streaming import gold_sql, pages_sql, silver_sql
from filmstrata.streaming.backfill import backfill
from filmstrata.streaming.gold import DailyGenreRatings, RatingSessions
from filmstrata.streaming.jobs import LayeredTable, read_inbox
from filmstrata.streaming.pages import FetchHealth, PageIngest
from filmstrata.streaming.silver import (
    DistinctRatingLog,
    MovieUpserts,
    RatingsAwaitingMovies,
    RatingUpserts,
)
from tests.support import Fetch, assert_matches_sql, make_page_body, collect_sorted

NOON = datetime(2024, 3, 9, 12)

# Job class -> (factory for extra constructor arguments, source tables, reference SQL for the expected result).
JOBS = {
    RatingUpserts: (
        lambda spark, data_dir: [
            partial(read_table, spark, data_dir, "dim_movie"),
            table_path(data_dir, "fact_rating"),
        ],
        ["bronze_ratings"],
        silver_sql.LATEST_RATINGS,
    ),
    MovieUpserts: (
        lambda spark, data_dir: [partial(read_table, spark, data_dir, "ingest_runs")],
        ["bronze_movies"],
        silver_sql.NEWEST_MOVIES,
    ),
    RatingsAwaitingMovies: (
        lambda *_: [],
        ["bronze_ratings", "bronze_movies"],
        silver_sql.RELEASED_RATING_TOTALS,
    ),
    DailyGenreRatings: (
        lambda spark, data_dir: read_tables(spark, data_dir, "bridge_movie_genre"),
        ["fact_rating"],
        gold_sql.DAILY_GENRE_RATINGS,
    ),
    RatingSessions: (lambda *_: [], ["fact_rating"], gold_sql.RATING_SESSIONS),
    FetchHealth: (lambda *_: [], ["api_pages"], pages_sql.FETCH_HEALTH),
}


def feed_batch(job, rows, schema):
    input_dir = f"{job.folder}-inbox"
    create_metadata_df(job.spark, rows, schema).write.mode("append").parquet(input_dir)
    job.catch_up(read_inbox(job.spark, input_dir, schema))


def crash_around_second_commit(job):
    """Inject a crash just before the second batch commits, and another just after it commits on retry."""
    publish = job.store.publish
    catch_up = job.catch_up
    call_counter = count(1)
    crashes = []

    def flaky_publish(*args):
        call_number = next(call_counter)
        commit = None if call_number == 2 else publish(*args)
        if call_number in (2, 3):
            crashes.append(call_number)
            raise InterruptedError("staged crash")
        return commit

    def catch_up_with_restart(*streams):
        try:
            catch_up(*streams)
        except StreamingQueryException as error:
            assert "staged crash" in str(error)
            catch_up_with_restart(*streams)

    job.store.publish, job.catch_up = flaky_publish, catch_up_with_restart
    return crashes


@pytest.mark.parametrize("job_type", JOBS, ids=lambda job_type: job_type.__name__)
def test_crashes_and_compaction_do_not_change_the_result(
    spark, awkward_dir, tmp_path, job_type
):
    make_args, source_tables, reference_sql = JOBS[job_type]
    job = job_type(spark, str(tmp_path), *make_args(spark, awkward_dir))
    for name, table in vars(job).items():
        if isinstance(table, LayeredTable):
            setattr(job, name, replace(table, max_layers=2))
    crashes = crash_around_second_commit(job)

    assert_matches_sql(
        backfill(job, *read_tables(spark, awkward_dir, *source_tables), instalments=4),
        awkward_dir,
        reference_sql,
    )
    assert crashes == [2, 3]
    layered_table_names = [
        table.name for table in vars(job).values() if isinstance(table, LayeredTable)
    ]
    assert all(len(job.store.head().tables[name]) < 4 for name in layered_table_names)


def test_late_arriving_earlier_fetch_replaces_page_records(spark, tmp_path):
    job = PageIngest(spark, str(tmp_path / "job"))
    crashes = crash_around_second_commit(job)
    fetches = [
        Fetch(
            5,
            body=make_page_body(
                [{"id": 5, "name": "A"}, {"id": 6, "name": "B"}, None, None]
            ),
        ),
        Fetch(2, body=make_page_body([{"id": 2, "name": "C"}, {"id": 0, "name": "D"}])),
        Fetch(9, body=make_page_body([{"id": 9, "name": "E"}])),
        Fetch(1, http_status=503),
    ]
    for batch in (fetches[:1], fetches[1:2], fetches[2:]):
        feed_batch(job, batch, FETCH_SCHEMA)

    assert crashes == [2, 3]
    assert collect_sorted(job.read()) == [("run-1", GENRES.endpoint, 1, 1, 1)]
    assert collect_sorted(job.accepted(GENRES).select("fetch_id", "id")) == [(2, 2)]
    assert collect_sorted(job.refused(GENRES).select("fetch_id", "page_position")) == [
        (2, 1)
    ]


def test_late_rating_merges_two_sessions(spark, tmp_path):
    job = RatingSessions(spark, str(tmp_path / "job"))
    first, middle, last = [
        (1, n, Decimal("1.5"), NOON + timedelta(minutes=30 * n)) for n in range(3)
    ]
    feed_batch(job, [first, last], FACT_RATING.schema)
    assert job.read().count() == 2
    feed_batch(job, [middle], FACT_RATING.schema)
    assert collect_sorted(job.read()) == [(1, NOON, last[3], 3, Decimal("4.5"))]


def test_rating_log_is_append_only(spark, tmp_path):
    first, second = [(1, 1, Decimal(stars), NOON) for stars in ("1.0", "9.9")]
    job = DistinctRatingLog(spark, str(tmp_path / "job"), state_partitions=2)
    feed_batch(job, [first] * 50, FACT_RATING.schema)
    initial_files = set(Path(job.log).glob("part-*"))

    restarted_job = DistinctRatingLog(spark, job.folder, state_partitions=2)
    feed_batch(
        restarted_job,
        [first, second, (None, 1, Decimal("1.0"), NOON)],
        FACT_RATING.schema,
    )
    assert collect_sorted(restarted_job.read()) == [first, second]
    assert initial_files < set(Path(job.log).glob("part-*"))
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
