"""Helpers for building test input and comparing results."""

from __future__ import annotations

import gzip
import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filmstrata.session import create_metadata_df
from filmstrata.sources.pages import FETCH_SCHEMA
from filmstrata.sources.tables import SCHEMAS, table_path


class Fetch(NamedTuple):
    fetch_id: int
    run_id: str = "run-1"
    endpoint: str = "/api/v1/genres"
    shard: int = 0
    page_offset: int = 0
    fetched_at: datetime = datetime(2025, 6, 1, 2, 0)
    http_status: int | None = 200
    next_link: str | None = None
    body: str | None = None


def make_page_body(records: list, total: object = None) -> str:
    return json.dumps(
        {
            "data": records,
            "pagination": {"total": len(records) if total is None else total},
        }
    )


def make_fetch_table(spark: SparkSession, fetches: Iterable[Fetch]) -> DataFrame:
    return create_metadata_df(spark, fetches, FETCH_SCHEMA)


def make_run_fetches(
    run_id: str = "run-1", day: int = 1, **collections: list
) -> list[Fetch]:
    """Build one page fetch per collection. Omitted collections default to a single valid record."""
    defaults = {
        "genres": [{"id": 1, "name": "Noir"}],
        "movies": [{"id": 1, "title": "Fog", "genres": [{"id": 1, "name": "Noir"}]}],
        "ratings": [{"user_id": 1, "movie_id": 1, "rating": 4.5, "timestamp": 86400}],
    }
    return [
        Fetch(
            day * 10 + index,
            run_id,
            f"/api/v1/{name}",
            fetched_at=datetime(2025, 6, day, 2),
            body=make_page_body(records),
        )
        for index, (name, records) in enumerate((defaults | collections).items())
    ]


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = StructType.fromDDL(ddl)
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last. Doubles are compared to six decimal places; further digits only break ties."""

    def sort_key(row: tuple, digits: int) -> list[tuple]:
        return [
            (value is None, round(value, digits) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(
        map(tuple, rows), key=lambda row: (sort_key(row, 6), sort_key(row, 15))
    )


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as a sorted list of tuples, with nulls last."""
    return sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    conn = duckdb.connect()
    for name in SCHEMAS:
        conn.read_parquet(table_path(data_dir, name)).create_view(name)
    return conn


def run_sql(data_dir: str, statement: str) -> list[tuple]:
    with connect_duckdb(data_dir) as conn:
        return sort_rows(conn.sql(statement).fetchall())


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that column names and rows match the DuckDB result, ignoring row order, with a tolerance for doubles."""
    with connect_duckdb(data_dir) as conn:
        result = conn.sql(statement)
        assert df.columns == result.columns
        expected = sort_rows(result.fetchall())
    assert collect_sorted(df) == [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in expected
    ]


def read_gzip_lines(directory: Path) -> list[str]:
    """Read the lines of all gzip part files under a directory."""
    return [
        line
        for path in sorted(directory.rglob("part-*.gz"))
        for line in gzip.decompress(path.read_bytes()).decode().splitlines()
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def task_counts(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the completed task count of each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    counts.extend(
        info.numCompletedTasks
        for info in map(tracker.getStageInfo, sorted(stage_ids))
        if info
    )
