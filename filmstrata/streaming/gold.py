"""Streaming jobs that incrementally update dashboard tables from incoming ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, floor, lit

from filmstrata.functions.ratings import RATING_SUM_TYPE, combined_totals, mean_rating
from filmstrata.functions.times import epoch_seconds, seconds_between
from filmstrata.plans.gold import genre_totals
from filmstrata.session import new_scratch_path
from filmstrata.sources.store import Commit
from filmstrata.sources.tables import read_table, read_tables
from filmstrata.streaming.backfill import backfill
from filmstrata.streaming.jobs import LayeredTable, TableJob

SESSION_GAP_SECONDS = 30 * 60

_TOTALS_SCHEMA = f"rating_count bigint, rating_sum {RATING_SUM_TYPE}"


class DailyGenreRatings(TableJob):
    """Maintains the rating count and mean rating per genre and day.

    Each batch is pre-aggregated by movie and day before the bridge join to avoid skew from popular movies.
    """

    def __init__(self, spark: SparkSession, job_dir: str, bridge: DataFrame) -> None:
        super().__init__(spark, job_dir)
        self.bridge = bridge
        self.totals = LayeredTable(
            self.store,
            "daily_genre_ratings",
            f"genre_id bigint, rating_date date, {_TOTALS_SCHEMA}",
            lambda totals: totals.groupBy("genre_id", "rating_date").agg(
                *combined_totals()
            ),
        )

    def apply(self, batch: DataFrame, base: Commit) -> dict[str, list[str]]:
        ratings = batch.withColumn("rating_date", col("rated_at").cast("date"))
        return self.totals.add(base, genre_totals(self.bridge, ratings, "rating_date"))

    def read(self) -> DataFrame:
        return self.totals.read().select(
            "genre_id", "rating_date", "rating_count", mean_rating()
        )


def merge_sessions(pieces: DataFrame) -> DataFrame:
    """Merge each user's partial sessions that overlap or are separated by at most the session gap.

    Partial sessions starting in the same 30-minute bucket always belong to one session, so they are
    pre-aggregated. This caps each user's window partition at 48 rows per day, regardless of rating volume.
    """
    start = col("session_start")
    end = col("session_end")
    session_aggs = (
        F.min(start).alias("session_start"),
        F.max(end).alias("session_end"),
        *combined_totals(),
    )
    buckets = pieces.groupBy(
        "user_id", floor(epoch_seconds(start) / SESSION_GAP_SECONDS)
    ).agg(*session_aggs)

    user_window = Window.partitionBy("user_id").orderBy(start)
    gap_seconds = seconds_between(
        F.max(end).over(user_window.rowsBetween(Window.unboundedPreceding, -1)), start
    )
    return (
        buckets.withColumn(
            "opens", coalesce(gap_seconds > SESSION_GAP_SECONDS, lit(True))
        )
        .withColumn("session_no", count_if("opens").over(user_window))
        .groupBy("user_id", "session_no")
        .agg(*session_aggs)
        .drop("session_no")
    )


class RatingSessions(TableJob):
    """Sessionizes each user's ratings with a 30-minute inactivity gap.

    Spark's built-in session windows are finalized at the watermark. These sessions still accept late
    ratings, and a rating that bridges two sessions merges them.
    """

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        schema = f"user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, {_TOTALS_SCHEMA}"
        self.sessions = LayeredTable(
            self.store, "rating_sessions", schema, merge_sessions
        )

    def apply(self, batch: DataFrame, base: Commit) -> dict[str, list[str]]:
        partial_sessions = batch.select(
            "user_id",
            col("rated_at").alias("session_start"),
            col("rated_at").alias("session_end"),
            lit(1).alias("rating_count"),
            col("rating").cast("decimal(8,1)").alias("rating_sum"),
        )
        return self.sessions.add(base, merge_sessions(partial_sessions))

    def read(self) -> DataFrame:
        return self.sessions.read()


def stream_daily_genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the ratings stream into daily counts and means per genre for the dashboard."""
    bridge, ratings = read_tables(spark, data_dir, "bridge_movie_genre", "fact_rating")
    return backfill(
        DailyGenreRatings(
            spark, new_scratch_path(spark, "daily-genre-ratings"), bridge
        ),
        ratings,
    )


def stream_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the ratings stream by user to distinguish bulk rating from regular activity."""
    job = RatingSessions(spark, new_scratch_path(spark, "rating-sessions"))
    return backfill(job, read_table(spark, data_dir, "fact_rating"))
