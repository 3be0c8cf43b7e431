"""Streaming jobs that keep silver and warehouse tables up to date as bronze records arrive."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from operator import call

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    sort_array,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from filmstrata.functions.ratings import rating_totals
from filmstrata.functions.text import parse_iso_date
from filmstrata.model import BRIDGE_MOVIE_GENRE, DIM_MOVIE, FACT_RATING
from filmstrata.operators.frames import first_per_key, union_by_name
from filmstrata.operators.joins import flag_orphans, lookup_join
from filmstrata.operators.merge import UNCHANGED, UPDATED
from filmstrata.plans.clean import build_movie_genre_bridge
from filmstrata.plans.load import latest_ratings, screen_ratings
from filmstrata.session import (
    run_concurrently,
    estimate_size_bytes,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from filmstrata.sources.files import (
    HadoopFileSystem,
    create_empty_table,
    partition_folder,
    read_parquet,
)
from filmstrata.sources.keyed import ChangeSet, KeyedTable
from filmstrata.sources.runs import FINISHED_STATUSES, list_runs
from filmstrata.sources.store import Commit
from filmstrata.sources.tables import SCHEMAS, read_table, table_path
from filmstrata.streaming.backfill import backfill
from filmstrata.streaming.jobs import LayeredTable, StreamJob, TableJob

_INPUT_BYTES_PER_STATE_PARTITION = 256 << 20
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def _compute_upsert_changes(
    table: KeyedTable, base: Commit, batch: DataFrame, is_newer: Column
) -> ChangeSet:
    """Compute the change set for upserting a batch with unique keys, updating only where ``is_newer`` holds."""
    candidates = table.near(batch, base)
    merged = table.compare(
        table.located(base) if candidates is None else candidates, batch
    )
    change = when((col("change") == UPDATED) & ~is_newer, UNCHANGED).otherwise(
        col("change")
    )
    return table.record(merged.withColumn("change", change))


class RatingUpserts(TableJob):
    """Upserts the latest rating per user and movie, and quarantines rows that fail fact table validation.

    After every batch, ``folder`` holds a warehouse whose fact table has one row per key. ``movies`` is
    called for each batch to reload the known movies. ``initial`` is the path of a Parquet fact table to
    bootstrap from, which is read in place.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        movies: Callable[[], DataFrame],
        initial: str | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.movies = movies
        self.facts = KeyedTable(
            self.store, FACT_RATING.name, FACT_RATING.schema, FACT_RATING.key
        )
        self.rejects = LayeredTable(
            self.store,
            "rejected_ratings",
            f"run_id string, {FACT_RATING.schema}, reasons string",
        )
        if initial and not (head := self.store.head()).version:
            self.store.publish(
                head, {self.facts.name: [self.store.files.absolute(initial)]}
            )

    def apply(self, batch: DataFrame, base: Commit) -> dict[str, list[str]]:
        validated = screen_ratings(batch, self.movies())
        accepted = validated.filter("reasons = ''")
        rejected = validated.filter("reasons != ''")
        is_newer = expr(
            "rated_at > previous_rated_at or rated_at = previous_rated_at and rating > previous_rating"
        )
        steps = [
            lambda: self.facts.stage(
                base,
                _compute_upsert_changes(
                    self.facts, base, latest_ratings(accepted), is_newer
                ),
            ),
            lambda: self.rejects.add(base, rejected),
        ]
        fact_paths, reject_paths = run_concurrently(self.spark, call, steps)
        return fact_paths | reject_paths

    def read(self) -> DataFrame:
        return self.facts.read()


class MovieUpserts(TableJob):
    """Upserts the movie dimension and genre bridge from each movie's first record in its latest finished run.

    After every batch, ``folder`` holds a warehouse with one row per movie and only the bridge rows of
    those records. ``run_log`` is called for each batch to reload the runs. Records from an unfinished run
    are buffered, then applied by the first batch or `catch_up` call after the run finishes.
    """

    _HELD = "held_records"

    def __init__(
        self, spark: SparkSession, folder: str, run_log: Callable[[], DataFrame]
    ) -> None:
        super().__init__(spark, folder)
        self.run_log = run_log
        self.movies = KeyedTable(
            self.store,
            DIM_MOVIE.name,
            f"{DIM_MOVIE.schema}, run_id string, seq bigint",
            ["id"],
        )
        self.links = KeyedTable(
            self.store,
            BRIDGE_MOVIE_GENRE.name,
            BRIDGE_MOVIE_GENRE.schema,
            BRIDGE_MOVIE_GENRE.key,
        )

    def apply(self, batch: DataFrame, base: Commit) -> dict[str, list[str]]:
        finished_run_ids = self._finished_runs()
        is_finished = col("run_id").isin(finished_run_ids)
        ready_paths = self._due(base, finished_run_ids)
        buffer_dir = self.store.stage(
            self._HELD,
            batch.filter(~is_finished).withColumn("run", col("run_id")),
            ["run"],
        )
        pending_paths = [
            path for path in base.tables.get(self._HELD, []) if path not in ready_paths
        ]

        released = read_parquet(self.spark, SCHEMAS["bronze_movies"], *ready_paths)
        records = first_per_key(
            union_by_name([released, batch.filter(is_finished)]),
            ["id"],
            [desc("run_id"), "seq"],
        )
        records = materialize(
            records.withColumn("release_date", parse_iso_date(col("release_date"))),
            "records",
        )
        is_newer = expr(
            "run_id > previous_run_id or run_id = previous_run_id and seq < previous_seq"
        )
        movie_changes = _compute_upsert_changes(self.movies, base, records, is_newer)

        def stage_bridge() -> dict[str, list[str]]:
            changed_ids = movie_changes.rows.select(col("id").alias("movie_id"))
            existing_links, new_links = (
                lookup_join(links, changed_ids, ["movie_id"], "left_semi")
                for links in (
                    self.links.located(base),
                    build_movie_genre_bridge(records),
                )
            )
            return self.links.stage(
                base, self.links.record(self.links.replace(existing_links, new_links))
            )

        movie_paths, bridge_paths = run_concurrently(
            self.spark,
            call,
            [partial(self.movies.stage, base, movie_changes), stage_bridge],
        )
        return (
            movie_paths
            | bridge_paths
            | {
                self._HELD: [
                    *pending_paths,
                    *self.store.files.glob(f"{buffer_dir}/run=*"),
                ]
            }
        )

    def catch_up(self, *streams: DataFrame) -> None:
        super().catch_up(*streams)
        if self._due(base := self.store.head(), self._finished_runs()):
            with scratch_scope(self.spark):
                self.store.publish(
                    base,
                    self.apply(
                        create_empty_table(self.spark, SCHEMAS["bronze_movies"]), base
                    ),
                )

    def _finished_runs(self) -> list[str]:
        return [
            run.run_id
            for run in list_runs(self.run_log())
            if run.status in FINISHED_STATUSES
        ]

    def _due(self, base: Commit, finished_run_ids: list[str]) -> list[str]:
        """Return the partition paths of buffered records whose run has finished."""
        partition_names = {
            partition_folder("run", run_id) for run_id in finished_run_ids
        }
        return [
            path
            for path in base.tables.get(self._HELD, [])
            if path.rpartition("/")[2] in partition_names
        ]

    def read(self) -> DataFrame:
        """Return each movie with its source run ID and its bridge rows aggregated into ``genre_ids``."""
        commit = self.store.head()
        links_by_movie = self.links.read(commit).groupBy(col("movie_id").alias("id"))
        genres = links_by_movie.agg(collect_list("genre_id").alias("ids"))
        genre_ids = concat_ws(",", sort_array("ids").cast("array<string>")).alias(
            "genre_ids"
        )
        return (
            self.movies.read(commit)
            .join(genres, "id", "left")
            .select(*DIM_MOVIE.columns, genre_ids, "run_id")
        )


class DistinctRatingLog(StreamJob):
    """Deduplicates ratings into an append-only log, no matter how late the duplicates arrive.

    Deduplication state is stored on disk in RocksDB, so each batch only looks up its own rows
    and never scans the log. ``state_partitions`` cannot change after the first start.
    """

    def __init__(self, spark: SparkSession, folder: str, state_partitions: int) -> None:
        super().__init__(spark, folder)
        self.log = f"{folder}/rating_log"
        self.settings = {
            "spark.sql.shuffle.partitions": state_partitions,
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
            "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        }

    def writer(self, ratings: DataFrame) -> DataStreamWriter:
        # Streaming deduplication has no map-side combine, so a heavily duplicated rating would overload one task.
        def deduplicate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from pa.table(batch).group_by(
                    batch.column_names, use_threads=False
                ).aggregate([]).to_batches()

        complete_ratings = ratings.select(*FACT_RATING.columns).dropna()
        deduplicated = complete_ratings.mapInArrow(
            deduplicate_batches, FACT_RATING.schema
        ).dropDuplicates()
        return deduplicated.writeStream.format("parquet").option("path", self.log)

    def read(self) -> DataFrame:
        return read_parquet(
            self.spark, FACT_RATING.schema, *HadoopFileSystem(self.spark).glob(self.log)
        )


class RatingsAwaitingMovies(TableJob):
    """Releases each complete rating to silver once its movie has arrived in the same run.

    A stream-stream join would retain every rating in state indefinitely, with all ratings for a hot movie
    in one partition. This job buffers only the unmatched ratings, in a persisted table.
    """

    _KEY = ["run_id", "movie_id"]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        rating_schema = f"run_id string, {FACT_RATING.schema}"
        self.arrived = LayeredTable(
            self.store, "arrived_movies", "run_id string, movie_id bigint"
        )
        self.released = LayeredTable(self.store, "silver_ratings", rating_schema)
        self.waiting = LayeredTable(
            self.store, "waiting_ratings", rating_schema, self._still_waiting
        )

    def _still_waiting(self, ratings: DataFrame) -> DataFrame:
        return lookup_join(ratings, self.arrived.read(), self._KEY, "left_anti")

    def prepare(self, ratings: DataFrame, movies: DataFrame) -> DataFrame:
        """Union both streams. A row with a null rating marks a movie arrival."""
        complete_ratings = ratings.select("run_id", *FACT_RATING.columns).dropna()
        return union_by_name(
            [complete_ratings, movies.select("run_id", col("id").alias("movie_id"))]
        )

    def apply(self, batch: DataFrame, base: Commit) -> dict[str, list[str]]:
        known_movies = self.arrived.read(base)
        batch_movies = batch.filter(isnull("rating")).select(*self._KEY).distinct()
        new_layer = self.store.stage(
            self.arrived.name, batch_movies.join(known_movies, self._KEY, "left_anti")
        )
        new_movies = self.arrived.read_layers([new_layer])

        # Each movie key is new only once, so released ratings can safely stay in the buffer until compaction.
        buffered = self.waiting.read_layers(base.tables.get(self.waiting.name, []))
        newly_matched = lookup_join(buffered, new_movies, self._KEY, "left_semi")
        ratings = flag_orphans(
            batch.filter(isnotnull("rating")),
            known_movies.unionByName(new_movies),
            self._KEY,
        )
        flagged = ratings.unionByName(newly_matched.withColumn("is_orphan", lit(False)))
        staging_dir = self.store.stage(self.released.name, flagged, ["is_orphan"])
        return {
            **self.arrived.add_layers(base, new_layer),
            **self.released.add_layers(
                base, *self.store.files.glob(f"{staging_dir}/is_orphan=false")
            ),
            **self.waiting.add_layers(
                base, *self.store.files.glob(f"{staging_dir}/is_orphan=true")
            ),
        }

    def read(self) -> DataFrame:
        """Return the count, sum and latest timestamp of released ratings per run and movie."""
        return (
            self.released.read()
            .groupBy(*self._KEY)
            .agg(*rating_totals(), F.max("rated_at").alias("last_rated_at"))
        )


def stream_upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of ratings into the fact table, keeping the latest rating per user and movie."""
    read_movies = partial(read_table, spark, data_dir, "dim_movie")
    fact_path = table_path(data_dir, "fact_rating")
    job = RatingUpserts(
        spark, new_scratch_path(spark, "rating-upserts"), read_movies, fact_path
    )
    return backfill(job, read_table(spark, data_dir, "bronze_ratings"))


def stream_upsert_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of movie records into a silver movie dimension and its genre bridge."""
    read_run_log = partial(read_table, spark, data_dir, "ingest_runs")
    job = MovieUpserts(spark, new_scratch_path(spark, "movie-upserts"), read_run_log)
    return backfill(job, read_table(spark, data_dir, "bronze_movies"))


def stream_distinct_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of repeated full snapshots into an append-only log of distinct ratings."""
    ratings = read_table(spark, data_dir, "bronze_ratings")
    state_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(estimate_size_bytes(ratings) / _INPUT_BYTES_PER_STATE_PARTITION),
    )
    return backfill(
        DistinctRatingLog(
            spark, new_scratch_path(spark, "rating-log"), state_partitions
        ),
        ratings,
    )


def stream_ratings_await_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings with late-arriving movies, buffering each rating until its movie arrives in the same run."""
    ratings = read_table(spark, data_dir, "bronze_ratings")
    movies = read_table(spark, data_dir, "bronze_movies").select("seq", "run_id", "id")
    return backfill(
        RatingsAwaitingMovies(spark, new_scratch_path(spark, "awaiting-movies")),
        ratings,
        movies,
    )
