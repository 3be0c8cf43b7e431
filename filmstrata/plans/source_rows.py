"""Run the extract step directly against the source tables, bypassing the API."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_variant_object

from filmstrata.functions.times import format_http_date
from filmstrata.model import COLLECTIONS, GENRES, MOVIES, RATINGS, Collection
from filmstrata.plans.extract import ingest_records, record_runs
from filmstrata.plans.prepare import (
    extract_distinct_genres,
    parse_movies,
    parse_ratings,
    select_valid_movies,
    select_valid_ratings,
)
from filmstrata.session import run_concurrently, materialize, new_scratch_path
from filmstrata.sources.lake import Lake, Manifest
from filmstrata.sources.runs import FAILED, Run, new_run_id, filter_by_runs
from filmstrata.sources.tables import read_table


def extract_source(
    lake: Lake, movies: DataFrame, genres: DataFrame, ratings: DataFrame
) -> list[Manifest]:
    """Ingest the three source tables as a new run, applying the same validation rules as for API records.

    No rows are shuffled. Movies use ``line_no`` as their sequence number in the run, so the first
    line takes precedence when an id is duplicated.
    """
    now = datetime.now(UTC)
    run = Run(new_run_id(now), now.date(), FAILED)
    started_at = now.replace(tzinfo=None)
    api_columns = {
        "title": col("original_title"),
        "release_date": format_http_date(col("release_date")),
    }
    tables = {
        GENRES: genres,
        MOVIES: movies.withColumns(api_columns),
        RATINGS: ratings.withColumnRenamed("epoch_time", "timestamp"),
    }

    def ingest(collection: Collection) -> Manifest:
        def get_run_records(runs: Sequence[Run]) -> DataFrame:
            records = tables[collection].select(
                to_variant_object(struct(*collection.record.names)).alias("record"),
                lit(run.run_id).alias("run_id"),
                lit(collection.endpoint).alias("endpoint"),
                lit(started_at.isoformat()).cast("timestamp_ntz").alias("fetched_at"),
                *([col("line_no").alias("seq")] if collection is MOVIES else []),
            )
            return filter_by_runs(records, runs)

        return ingest_records(
            lake, collection, {run: (started_at, started_at)}, get_run_records
        )[0]

    return record_runs(lake, run_concurrently(lake.spark, ingest, COLLECTIONS))


def extract_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and ingest the raw CSV exports into bronze, and return a summary of each non-empty collection."""
    movies = materialize(
        select_valid_movies(parse_movies(read_table(spark, data_dir, "movie_csv"))),
        "source-movies",
    )
    ratings = select_valid_ratings(
        parse_ratings(read_table(spark, data_dir, "rating_csv"))
    ).distinct()
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    extract_source(lake, movies, extract_distinct_genres(movies), ratings)
    non_empty_manifests = lake.bronze.manifests().filter(
        "records_valid + records_invalid > 0"
    )
    return non_empty_manifests.select(
        "dataset", "status", "records_valid", "records_invalid"
    )
