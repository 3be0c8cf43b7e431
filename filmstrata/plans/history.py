"""Change data capture from full snapshots, recovering the history that upserts overwrite."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, get, struct, when

from filmstrata.functions.lists import array_literal, concat_matching_labels
from filmstrata.functions.times import seconds_between
from filmstrata.model import DIM_MOVIE, FACT_RATING
from filmstrata.operators.merge import UPDATED, diff_snapshots, find_unchanged_intervals
from filmstrata.plans.clean import deduplicate_movies
from filmstrata.session import new_scratch_path, create_metadata_df
from filmstrata.sources.files import write_table
from filmstrata.sources.runs import (
    FINISHED_STATUSES,
    Run,
    lookup_snapshot_date,
    read_snapshots,
    filter_by_runs,
)
from filmstrata.sources.tables import read_table, read_tables


def movie_changes(movies: DataFrame, snapshots: Sequence[Run]) -> DataFrame:
    """Return the movies inserted, updated or deleted in each snapshot, with the changed columns for updates."""
    columns = DIM_MOVIE.value_columns
    deduplicated = deduplicate_movies(filter_by_runs(movies, snapshots))
    changed_columns = concat_matching_labels(
        (name, ~col("old")[name].eqNullSafe(col("new")[name])) for name in columns
    )
    return diff_snapshots(
        deduplicated, DIM_MOVIE.key, struct(*columns), len(snapshots)
    ).select(
        lookup_snapshot_date(col("snapshot_no"), snapshots).alias("snapshot_date"),
        "id",
        "change",
        when(col("change") == UPDATED, changed_columns).alias("changed_columns"),
    )


def rating_changes(ratings: DataFrame, snapshots: Sequence[Run]) -> DataFrame:
    """Build a change feed from each snapshot's latest rating per user and movie, breaking ties by highest rating."""
    non_null_ratings = filter_by_runs(
        ratings.dropna(subset=FACT_RATING.columns), snapshots
    )
    return diff_snapshots(
        non_null_ratings, FACT_RATING.key, struct("rated_at", "rating"), len(snapshots)
    ).select(
        lookup_snapshot_date(col("snapshot_no"), snapshots).alias("snapshot_date"),
        *FACT_RATING.key,
        "change",
        *[
            col(side)[name].alias(f"{side}_{name}")
            for side in ("old", "new")
            for name in FACT_RATING.value_columns
        ],
    )


def movie_versions(movies: DataFrame, snapshots: Sequence[Run]) -> DataFrame:
    """Build SCD Type 2 history: one row per movie version, from ``valid_from`` to ``valid_to`` (exclusive)."""
    deduplicated = deduplicate_movies(filter_by_runs(movies, snapshots))
    return find_unchanged_intervals(
        deduplicated, DIM_MOVIE.key, DIM_MOVIE.value_columns
    ).select(
        *DIM_MOVIE.columns,
        lookup_snapshot_date(col("first_no"), snapshots).alias("valid_from"),
        lookup_snapshot_date(col("last_no") + 1, snapshots).alias("valid_to"),
    )


def late_arrivals(run_log: DataFrame, ratings: DataFrame) -> DataFrame:
    """Count new ratings per finished run after the first, and those timestamped before the previous run started."""
    finished_runs = sorted(
        run_log.filter(col("status").isin(*FINISHED_STATUSES)).collect(),
        key=lambda row: row.run_id,
    )
    runs = [Run(row.run_id, row.snapshot_date, row.status) for row in finished_runs]
    event_key = [*FACT_RATING.key, "rated_at"]
    run_ratings = filter_by_runs(ratings.dropna(subset=event_key), runs)
    first_seen = run_ratings.groupBy(*event_key).agg(
        F.min("snapshot_no").alias("run_no")
    )

    start_times = array_literal(
        [row.started_at for row in finished_runs], "string"
    ).cast("array<timestamp_ntz>")
    lateness = seconds_between(col("rated_at"), get(start_times, col("run_no") - 1))
    run_stats = first_seen.groupBy("run_no").agg(
        count("*").alias("new_ratings"),
        count_if(lateness > 0).alias("late_ratings"),
        F.max(when(lateness > 0, lateness.cast("bigint"))).alias("max_late_seconds"),
    )
    indexed_runs = create_metadata_df(
        run_log.sparkSession,
        enumerate(run.run_id for run in runs),
        "run_no int, run_id string",
    )
    report = indexed_runs.filter("run_no > 0").join(run_stats, "run_no", "left")
    return report.fillna(0, ["new_ratings", "late_ratings"]).drop("run_no")


def snapshot_diff_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the movie changes between consecutive snapshots."""
    return movie_changes(
        read_table(spark, data_dir, "bronze_movies"), read_snapshots(spark, data_dir)
    )


def snapshot_diff_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rating inserts, updates and deletes between consecutive snapshots, partitioned by snapshot date."""
    change_feed = rating_changes(
        read_table(spark, data_dir, "bronze_ratings"), read_snapshots(spark, data_dir)
    )
    return write_table(
        change_feed, new_scratch_path(spark, "rating-changes"), ["snapshot_date"]
    )


def movie_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 movie history table, with one row per movie version."""
    versions = movie_versions(
        read_table(spark, data_dir, "bronze_movies"), read_snapshots(spark, data_dir)
    )
    return write_table(versions, new_scratch_path(spark, "movie-history"))


def late_rating_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving ratings that a timestamp-based incremental extract would miss."""
    return late_arrivals(*read_tables(spark, data_dir, "ingest_runs", "bronze_ratings"))
