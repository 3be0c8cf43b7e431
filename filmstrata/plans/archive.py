"""Archive runs from bronze tables to the data lake, and read snapshots back."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from filmstrata.model import FACT_RATING, RATINGS, Collection
from filmstrata.session import run_concurrently, new_scratch_path
from filmstrata.sources.lake import Bronze, Lake, Manifest
from filmstrata.sources.ndjson import MAX_FILE_SIZE, NdjsonScan, write_rotated
from filmstrata.sources.runs import Run, filter_by_runs, select_snapshot_runs
from filmstrata.sources.tables import read_table, read_tables

# Split each run into at least this many files, so that even small runs can be read in parallel.
_FILES_PER_SMALL_RUN = 4


def to_bronze_records(df: DataFrame) -> DataFrame:
    """Map a bronze table's columns to the fields used in the lake's files."""
    return df.drop("file_no").withColumnRenamed("rated_at", "timestamp")


def archive_runs(
    bronze: Bronze, run_log: DataFrame, tables: Mapping[Collection, DataFrame]
) -> None:
    """Write each run in ``run_log`` to its bronze directories, along with its manifests and run record."""
    run_entries = {
        Run(entry.run_id, entry.snapshot_date, entry.status): entry
        for entry in run_log.collect()
    }

    def archive_collection(collection: Collection) -> None:
        records = filter_by_runs(
            to_bronze_records(tables[collection]), list(run_entries)
        ).drop("snapshot_no")
        bronze.write(collection, records, list(run_entries))
        counts_by_run = dict(records.groupBy("run_id").count().collect())
        for run, entry in run_entries.items():
            manifest = Manifest(
                run_id=run.run_id,
                dataset=collection.name,
                endpoint=collection.endpoint,
                snapshot_date=run.snapshot_date,
                started_at=entry.started_at,
                finished_at=entry.finished_at,
                status=run.status,
                records_valid=counts_by_run.get(run.run_id, 0),
                records_invalid=None,
            )
            bronze.write_manifest(manifest)

    run_concurrently(bronze.spark, archive_collection, list(tables))
    for run in run_entries:
        bronze.record_run(run)


def latest_snapshot(bronze: Bronze, collection: Collection) -> DataFrame:
    """Read a collection from the latest completed run, without listing files of failed or superseded runs."""
    return bronze.read(collection, select_snapshot_runs(bronze.runs())[-1:])


def file_cap(run_size: int) -> int:
    """Return the file rotation threshold for a run of ``run_size`` characters."""
    return min(MAX_FILE_SIZE, math.ceil(run_size / _FILES_PER_SMALL_RUN))


def read_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all ratings runs to date-partitioned directories and read back the latest completed snapshot."""
    bronze = Lake(spark, new_scratch_path(spark, "lake")).bronze
    run_log, all_ratings = read_tables(spark, data_dir, "ingest_runs", "bronze_ratings")
    archive_runs(bronze, run_log, {RATINGS: all_ratings})
    ratings = latest_snapshot(bronze, RATINGS).withColumnRenamed(
        "timestamp", "rated_at"
    )
    return ratings.select("snapshot_date", "run_id", *FACT_RATING.columns)


def write_rotated_bronze_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each ratings run as numbered gzip NDJSON files, rotated by size, and return their lines."""
    output_dir = f"{new_scratch_path(spark, 'lake')}/bronze/ratings"
    run_paths = write_rotated(
        to_bronze_records(read_table(spark, data_dir, "bronze_ratings")),
        output_dir,
        "run_id",
        file_cap,
    )
    lines = NdjsonScan(
        spark,
        run_paths,
        RATINGS.bronze_schema,
        partitions="run_id string",
        base=output_dir,
    ).lines()
    relative_path = substring_index("file_path", "/", -2)
    return lines.select(
        "run_id", col("value").alias("json_line"), relative_path.alias("file_name")
    )
