"""Clean bronze snapshots into the four silver tables of the star schema.

The builders accept any number of snapshots, identified by ``snapshot_date``, so a backfill runs
one job per table rather than one per day. They do not fix records that the load step would reject.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from operator import call
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    monotonically_increasing_id,
    substring_index,
)

from filmstrata.functions.lists import distinct_ids
from filmstrata.functions.text import parse_iso_date
from filmstrata.model import (
    BRIDGE_MOVIE_GENRE,
    COLLECTIONS,
    DIM_GENRE,
    DIM_MOVIE,
    FACT_RATING,
    GENRES,
    MOVIES,
    RATINGS,
    STAR_SCHEMA,
    Collection,
)
from filmstrata.operators.constraints import Table
from filmstrata.operators.frames import first_per_key
from filmstrata.operators.joins import drop_orphans
from filmstrata.plans.archive import archive_runs
from filmstrata.session import (
    run_concurrently,
    materialize,
    new_scratch_path,
    scratch_scope,
    create_metadata_df,
)
from filmstrata.sources.lake import (
    Bronze,
    Lake,
    Silver,
    UnfinishedRunError,
    count_by_date,
)
from filmstrata.sources.runs import (
    Run,
    read_snapshots,
    filter_by_runs,
    select_snapshot_runs,
)
from filmstrata.sources.tables import read_table

SOURCE_COLLECTION_BY_TABLE = {
    DIM_GENRE: GENRES,
    DIM_MOVIE: MOVIES,
    BRIDGE_MOVIE_GENRE: MOVIES,
    FACT_RATING: RATINGS,
}

# Fall back to file and line order for records with no explicit position in the run.
_INGEST_ORDER = ("seq", "fetch_id", "page_position", "file_name", "line_order")

log = logging.getLogger(__name__)


class CleanedTable(NamedTuple):
    snapshot_date: date
    table_name: str
    rows_read: int
    rows_written: int


def deduplicate_movies(movies: DataFrame, order: Sequence[str] = ("seq",)) -> DataFrame:
    """Keep the first record per snapshot and movie id, and parse release dates, setting invalid ones to null."""
    deduplicated = first_per_key(movies, ["snapshot_date", "id"], order)
    return deduplicated.withColumn("release_date", parse_iso_date(col("release_date")))


def build_movie_genre_bridge(movies: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one (movie_id, genre_id) row per distinct genre of each movie record, without a shuffle."""
    genre_ids = explode(distinct_ids(col("genres"))).alias("genre_id")
    return movies.select(*passthrough_cols, col("id").alias("movie_id"), genre_ids)


def build_rating_facts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the ratings that have no nulls and reference a movie in the same snapshot."""
    non_null_ratings = ratings.select("snapshot_date", *FACT_RATING.columns).dropna()
    return drop_orphans(
        non_null_ratings,
        movies.withColumnRenamed("id", "movie_id"),
        ["snapshot_date", "movie_id"],
    )


def clean(
    bronze: Bronze,
    silver: Silver,
    snapshots: Sequence[Run] | None = None,
    skip_unreadable: bool = False,
) -> list[CleanedTable]:
    """Clean the given snapshots (default: all in bronze), overwriting only their dates in silver.

    The gzip files are decompressed and parsed once, into scratch tables. If a snapshot's record counts
    do not match its manifests, an error is raised and silver is left unchanged. With ``skip_unreadable``,
    the snapshot is built from its readable files instead, which takes an extra pass, and the mismatch is logged.
    """
    snapshots = select_snapshot_runs(bronze.runs()) if snapshots is None else snapshots
    expected_counts = {
        (collection, run): bronze.promised_records(collection, run)
        for collection in COLLECTIONS
        for run in snapshots
    }

    def stage_collection(collection: Collection) -> DataFrame:
        non_empty_runs = [run for run in snapshots if expected_counts[collection, run]]
        return materialize(
            _select_required_columns(
                collection, bronze.read(collection, non_empty_runs, skip_unreadable)
            ),
            "bronze",
        )

    with scratch_scope(bronze.spark):
        staged = dict(
            zip(
                COLLECTIONS,
                run_concurrently(bronze.spark, stage_collection, COLLECTIONS),
            )
        )
        rows_read = count_by_date(
            {collection.name: df for collection, df in staged.items()}
        )
        for (collection, run), expected in expected_counts.items():
            if (actual := rows_read[collection.name, run.snapshot_date]) != expected:
                message = f"run {run.run_id} has {actual} readable {collection.name}, its manifest promises {expected}"
                if not skip_unreadable:
                    raise UnfinishedRunError(message)
                log.warning(message)
        with silver.replacing(snapshots) as dates:
            _write_star_schema(
                silver, dates, staged[GENRES], staged[MOVIES], staged[RATINGS]
            )
    return [
        CleanedTable(
            snapshot.snapshot_date,
            table.name,
            rows_read[source.name, snapshot.snapshot_date],
            snapshot.row_counts[table.name],
        )
        for snapshot in map(silver.snapshot_of, snapshots)
        for table, source in SOURCE_COLLECTION_BY_TABLE.items()
    ]


def _select_required_columns(collection: Collection, records: DataFrame) -> DataFrame:
    if collection is not MOVIES:
        return records.select("snapshot_date", *collection.record.names)
    file_order = {
        "file_name": substring_index("file_path", "/", -1),
        "line_order": monotonically_increasing_id(),
    }
    return records.withColumns(file_order).select(
        "snapshot_date", *collection.record.names, *_INGEST_ORDER
    )


def _write_star_schema(
    silver: Silver,
    dates: list[date],
    genres: DataFrame,
    movies: DataFrame,
    ratings: DataFrame,
) -> None:
    def write_dimensions_and_bridge() -> None:
        unique_movies = deduplicate_movies(movies, _INGEST_ORDER).select(
            "snapshot_date", *DIM_MOVIE.columns, "genres"
        )
        unique_movies = materialize(unique_movies, "first-records")
        tables = {
            DIM_GENRE: genres,
            DIM_MOVIE: unique_movies,
            BRIDGE_MOVIE_GENRE: build_movie_genre_bridge(
                unique_movies, "snapshot_date"
            ),
        }
        run_concurrently(
            silver.spark,
            lambda table: silver.write(table, tables[table], dates),
            list(tables),
        )

    def write_facts() -> None:
        silver.write(
            FACT_RATING,
            build_rating_facts(
                ratings.withColumnRenamed("timestamp", "rated_at"), movies
            ),
            dates,
        )

    run_concurrently(silver.spark, call, [write_dimensions_and_bridge, write_facts])


def build_silver_table(
    spark: SparkSession, data_dir: str, table: Table, snapshots: Sequence[Run]
) -> DataFrame:
    """Build one silver table for the given snapshots directly from the bronze tables in ``data_dir``."""

    def read_bronze(table_name: str) -> DataFrame:
        return filter_by_runs(read_table(spark, data_dir, table_name), snapshots)

    builders = {
        DIM_GENRE: lambda: read_bronze("bronze_genres"),
        DIM_MOVIE: lambda: deduplicate_movies(read_bronze("bronze_movies")),
        BRIDGE_MOVIE_GENRE: lambda: build_movie_genre_bridge(
            deduplicate_movies(read_bronze("bronze_movies")), "snapshot_date"
        ),
        FACT_RATING: lambda: build_rating_facts(
            read_bronze("bronze_ratings"), read_bronze("bronze_movies")
        ),
    }
    return builders[table]().select("snapshot_date", *table.columns)


def write_silver(spark: SparkSession, data_dir: str) -> Silver:
    """Write a new silver layer from all snapshots of the bronze tables in ``data_dir``."""
    snapshots = read_snapshots(spark, data_dir)
    silver = Silver(spark, f"{new_scratch_path(spark, 'lake')}/silver")
    with silver.replacing(snapshots) as dates:
        run_concurrently(
            spark,
            lambda table: silver.write(
                table, build_silver_table(spark, data_dir, table, snapshots), dates
            ),
            STAR_SCHEMA,
        )
    return silver


def _clean_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    snapshots = read_snapshots(spark, data_dir)
    dates = [run.snapshot_date for run in snapshots]
    silver = Silver(spark, f"{new_scratch_path(spark, 'lake')}/silver")
    silver.write(table, build_silver_table(spark, data_dir, table, snapshots), dates)
    return silver.read(table, dates)


def clean_silver_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the snapshots as bronze files, clean them into silver, and report the rows read and written."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    run_ids = [run.run_id for run in read_snapshots(spark, data_dir)]
    run_log = read_table(spark, data_dir, "ingest_runs").filter(
        col("run_id").isin(run_ids)
    )
    archive_runs(
        lake.bronze,
        run_log,
        {
            collection: read_table(spark, data_dir, f"bronze_{collection.name}")
            for collection in COLLECTIONS
        },
    )
    report = clean(lake.bronze, lake.silver)
    return create_metadata_df(
        spark,
        report,
        "snapshot_date date, table_name string, rows_read bigint, rows_written bigint",
    )


def clean_dim_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver genre dimension for each snapshot."""
    return _clean_table(spark, data_dir, DIM_GENRE)


def clean_dim_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver movie dimension for each snapshot: first record per id, lenient date parsing, fixed schema."""
    return _clean_table(spark, data_dir, DIM_MOVIE)


def clean_bridge_movie_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver movie-genre bridge table for each snapshot by exploding the nested genre lists."""
    return _clean_table(spark, data_dir, BRIDGE_MOVIE_GENRE)


def clean_fact_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver rating facts for each snapshot, dropping rows with nulls or no movie in that snapshot."""
    return _clean_table(spark, data_dir, FACT_RATING)
