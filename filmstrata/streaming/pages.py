"""Streaming jobs that process page fetches from a running extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, desc, lit, window

from filmstrata.model import COLLECTIONS, Collection
from filmstrata.operators.frames import first_per_key
from filmstrata.operators.joins import lookup_join
from filmstrata.plans.extract import (
    select_valid_records,
    validate_records,
    select_invalid_records,
)
from filmstrata.session import run_concurrently, new_scratch_path
from filmstrata.sources.lake import Quarantine, parse_quarantine_records
from filmstrata.sources.ndjson import MAX_FILE_SIZE, NdjsonScan, write_ndjson
from filmstrata.sources.pages import PAGE_KEY, explode_page_records, read_pages
from filmstrata.sources.service import RETRY_STATUSES
from filmstrata.sources.store import Commit
from filmstrata.sources.tables import read_table
from filmstrata.streaming.backfill import backfill
from filmstrata.streaming.jobs import LayeredTable, TableJob


class PageIngest(TableJob):
    """Validates incoming pages and routes records to bronze or quarantine, deduplicating fetches with a ledger.

    A fetch is written unless the ledger already has an earlier one for its page. An earlier fetch that
    arrives late replaces the ledger entry. `accepted` and `refused` filter on the ledger, which
    excludes records from superseded fetches and uncommitted batches.
    """

    def __init__(
        self, spark: SparkSession, job_dir: str, max_file_size: int = MAX_FILE_SIZE
    ) -> None:
        super().__init__(spark, job_dir)
        self.max_file_size = max_file_size
        self.ledger = LayeredTable(
            self.store,
            "page_ledger",
            "run_id string, endpoint string, shard bigint, page_offset bigint, fetch_id bigint, "
            "records_valid bigint, records_invalid bigint",
            lambda entries: first_per_key(entries, PAGE_KEY, ["fetch_id"]),
        )

    def apply(self, batch: DataFrame, base: Commit) -> dict[str, list[str]]:
        run_ids = dict(batch.groupBy("endpoint").agg(collect_set("run_id")).collect())
        committed = self.ledger.read(base).select(
            *PAGE_KEY, col("fetch_id").alias("counted_id")
        )

        def ingest_collection(collection: Collection) -> str:
            predicate = (col("endpoint") == collection.endpoint) & col("run_id").isin(
                run_ids[collection.endpoint]
            )
            pages = read_pages(batch.filter(predicate)).join(
                committed.filter(predicate), list(PAGE_KEY), "left"
            )
            new_pages = pages.filter(
                "delivered and (counted_id is null or fetch_id < counted_id)"
            )
            validated = validate_records(
                explode_page_records(new_pages, keep_empty_pages=True), collection
            )
            for layer, records, embedded in (
                ("bronze", select_valid_records(validated, "run_id"), None),
                (
                    "quarantine",
                    select_invalid_records(validated, "run_id"),
                    Quarantine.embedded,
                ),
            ):
                target_dir = f"{layer}/{collection.name}/batch={base.version + 1}"
                with self.store.files.staged_for(
                    self.folder, [target_dir]
                ) as staging_dir:
                    write_ndjson(
                        records,
                        f"{staging_dir}/{target_dir}",
                        ["run_id"],
                        self.max_file_size,
                        embedded,
                    )
            entries = validated.groupBy(*PAGE_KEY, "fetch_id").agg(
                count_if(col("layer") == "bronze").alias("records_valid"),
                count_if(col("layer") == "quarantine").alias("records_invalid"),
            )
            return self.store.stage(self.ledger.name, entries)

        collections = [
            collection for collection in COLLECTIONS if collection.endpoint in run_ids
        ]
        return self.ledger.add_layers(
            base, *run_concurrently(batch.sparkSession, ingest_collection, collections)
        )

    def read(self) -> DataFrame:
        """Return the cumulative manifest counts per run and endpoint."""
        sums = [
            F.sum(name).alias(name) for name in ("records_valid", "records_invalid")
        ]
        return (
            self.ledger.read()
            .groupBy("run_id", "endpoint")
            .agg(count("*").alias("page_count"), *sums)
        )

    def accepted(self, collection: Collection) -> DataFrame:
        """Return a collection's bronze records."""
        return self._counted(self._scan("bronze", collection).records(), collection)

    def refused(self, collection: Collection) -> DataFrame:
        """Return a collection's quarantined records."""
        return self._counted(
            parse_quarantine_records(self._scan("quarantine", collection).lines()),
            collection,
        )

    def _scan(self, layer: str, collection: Collection) -> NdjsonScan:
        root = f"{self.folder}/{layer}/{collection.name}"
        partition_dirs = self.store.files.glob(f"{root}/batch=*/run_id=*")
        schema = f"{collection.bronze_schema}, fetch_id bigint, page_position int"
        return NdjsonScan(
            self.spark,
            partition_dirs,
            schema,
            partitions="batch bigint, run_id string",
            base=root,
        )

    def _counted(self, records: DataFrame, collection: Collection) -> DataFrame:
        fetches = (
            self.ledger.read()
            .filter(col("endpoint") == collection.endpoint)
            .select("run_id", "fetch_id")
        )
        return lookup_join(
            records.drop("batch", "file_path"), fetches, fetches.columns, "left_semi"
        )


class FetchHealth(TableJob):
    """Counts fetches and failures per endpoint in 10-minute windows that slide every 5 minutes.

    The state is one row per endpoint and window, small enough to keep every window open for late fetches.
    """

    _COUNTS = ("fetch_count", "retryable_count", "timeout_count", "failure_count")

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        self.settings = {"spark.sql.shuffle.partitions": 4}
        self.windows = LayeredTable(
            self.store,
            "fetch_health",
            ", ".join(
                [
                    "endpoint string",
                    "window_start timestamp_ntz",
                    *[f"{name} bigint" for name in self._COUNTS],
                ]
            ),
            lambda updates: first_per_key(
                updates, ["endpoint", "window_start"], [desc("fetch_count")]
            ),
        )

    def prepare(self, fetches: DataFrame) -> DataFrame:
        status = col("http_status")
        conditions = (
            lit(True),
            status.isin(*RETRY_STATUSES),
            status.isNull(),
            ~status.eqNullSafe(200),
        )
        return (
            fetches.groupBy("endpoint", window("fetched_at", "10 minutes", "5 minutes"))
            .agg(
                *[
                    count_if(condition).alias(name)
                    for name, condition in zip(self._COUNTS, conditions)
                ]
            )
            .select(
                "endpoint", col("window.start").alias("window_start"), *self._COUNTS
            )
        )

    def apply(self, batch: DataFrame, base: Commit) -> dict[str, list[str]]:
        return self.windows.add(base, batch)

    def read(self) -> DataFrame:
        failure_rate = col("failure_count") / col("fetch_count")
        return (
            self.windows.read()
            .withColumn("failure_share", failure_rate)
            .drop("failure_count")
        )


def stream_ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream API pages into bronze and quarantine, and return the cumulative manifest counts."""
    return backfill(
        PageIngest(spark, new_scratch_path(spark, "page-ingest")),
        read_table(spark, data_dir, "api_pages"),
    )


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor a stream of fetches for throttling, server errors and timeouts over sliding windows."""
    fetches = read_table(spark, data_dir, "api_pages").select(
        "endpoint", "fetched_at", "http_status"
    )
    return backfill(
        FetchHealth(spark, new_scratch_path(spark, "fetch-health")), fetches
    )
