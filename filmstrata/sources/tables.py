"""Schemas and readers for the data directory, which holds one Parquet table per stage input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmstrata.model import (
    DIM_GENRE,
    DIM_MOVIE,
    FACT_RATING,
    GENRES,
    MOVIES,
    STAR_SCHEMA,
)
from filmstrata.sources.files import read_parquet
from filmstrata.sources.pages import FETCH_SCHEMA

SCHEMAS = {
    "movie_csv": "line_no bigint, csv_line string",
    "rating_csv": "line_no bigint, csv_line string",
    "api_requests": (
        "request_id bigint, requested_at timestamp_ntz, route string, movie_id bigint, "
        "limit_arg string, offset_arg string"
    ),
    "api_pages": FETCH_SCHEMA,
    "irregular_pages": FETCH_SCHEMA,
    "ingest_runs": (
        "run_id string, snapshot_date date, started_at timestamp_ntz, finished_at timestamp_ntz, status string"
    ),
    "bronze_genres": f"run_id string, {GENRES.bronze_schema}",
    "bronze_movies": f"seq bigint, run_id string, {MOVIES.bronze_schema}",
    "bronze_ratings": f"run_id string, file_no bigint, {FACT_RATING.schema}",
    **{table.name: table.schema for table in STAR_SCHEMA},
    **{
        f"external_{table.name}": f"row_no bigint, {table.schema}"
        for table in (DIM_GENRE, DIM_MOVIE, FACT_RATING)
    },
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, SCHEMAS[name], table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
