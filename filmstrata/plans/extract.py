"""Extract stage: validate API pages and write bronze records, quarantined records and manifests."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from operator import call

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    map_keys,
    posexplode_outer,
    sort_array,
    to_json,
    when,
)

from filmstrata.functions.json_values import as_object_map
from filmstrata.functions.lists import format_entries
from filmstrata.model import COLLECTIONS, GENRES, MOVIES, RATINGS, Collection
from filmstrata.operators.frames import union_by_name
from filmstrata.operators.validation import is_valid, validate
from filmstrata.session import (
    run_concurrently,
    estimate_size_bytes,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from filmstrata.sources.lake import Lake, Manifest
from filmstrata.sources.pages import (
    PAGE_KEY,
    explode_page_records,
    read_pages,
    record_to_json,
    compute_traversal_totals,
)
from filmstrata.sources.runs import (
    FAILED,
    PARTIAL,
    SUCCESS,
    Run,
    new_run_id,
    filter_by_runs,
    worst_status,
)
from filmstrata.sources.service import PagedSource, Service
from filmstrata.sources.tables import read_table

_INGEST_ORDER = ("seq", "fetch_id", "page_position")
_EMPTY_RUN_STATS = Row(given_up=0, valid=0, invalid=0, unexpected_fields=[])

# Repartition only captures of up to 64 MB: they are often one row group, which a single task would validate.
_CAPTURE_BYTES_PER_TASK = 256 << 10
_SMALL_CAPTURE_TASKS = 256

log = logging.getLogger(__name__)

Period = tuple[datetime, datetime]


def validate_records(records: DataFrame, collection: Collection) -> DataFrame:
    """Validate each ``record`` once and materialize the result for all downstream writes and counts.

    ``layer`` is the record's destination. It is null for rows without a ``page_position``, which are
    placeholders for empty pages. Only invalid records retain their JSON text.
    """
    is_record = (
        isnotnull("page_position") if "page_position" in records.columns else lit(True)
    )
    routing = {
        "layer": when(~is_record & isnull("record"), None)
        .when(is_valid(), "bronze")
        .otherwise("quarantine"),
        "record": when(
            ~is_valid(),
            record_to_json() if "verbatim" in records.columns else to_json("record"),
        ),
    }
    return materialize(
        validate(records, collection.record).withColumns(routing).drop("verbatim"),
        "checked-records",
    )


def select_valid_records(validated: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select valid records for bronze, with their typed fields and ingest order columns."""
    return validated.filter("layer = 'bronze'").select(
        "values.*", *_ingest_order_columns(validated), *passthrough_columns
    )


def select_invalid_records(
    validated: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Select invalid records for quarantine, with their source metadata, validation errors and JSON text."""
    return validated.filter("layer = 'quarantine'").select(
        "endpoint",
        col("fetched_at").alias("retrieved_at"),
        col("errors").alias("validation_errors"),
        *_ingest_order_columns(validated),
        "record",
        *passthrough_columns,
    )


def _ingest_order_columns(validated: DataFrame) -> list[str]:
    return [name for name in _INGEST_ORDER if name in validated.columns]


def extract(fetches: DataFrame, lake: Lake, verify: bool = True) -> list[Manifest]:
    """Ingest the three collections of every run in ``fetches`` and record each run's final status.

    A collection fails if a page was never fetched successfully or, with ``verify``, if its pagination
    totals and links show it is incomplete. Rerunning after an interruption reprocesses only the
    collections without a finished manifest.
    """
    return record_runs(lake, ingest(fetches, lake, COLLECTIONS, verify))


def run_status(manifests: Sequence[Manifest]) -> str:
    """Return a run's overall status. A missing collection fails the run because the snapshot is incomplete."""
    statuses = {manifest.dataset: manifest.status for manifest in manifests}
    return worst_status(
        statuses.get(collection.name, FAILED) for collection in COLLECTIONS
    )


def record_runs(lake: Lake, manifests: list[Manifest]) -> list[Manifest]:
    for run_id, snapshot_date in {
        (manifest.run_id, manifest.snapshot_date) for manifest in manifests
    }:
        status = run_status(
            [manifest for manifest in manifests if manifest.run_id == run_id]
        )
        lake.bronze.record_run(Run(run_id, snapshot_date, status))
    return manifests


def capture_service(
    service: Service,
    lake: Lake,
    run_id: str | None = None,
    connections: int | None = None,
) -> DataFrame:
    """Fetch the three collections from an authenticated service into the lake's ``capture`` directory.

    Starts a new run by default. Pass the ``run_id`` of an interrupted or failed run to fetch its missing pages.
    """
    run_id = run_id or new_run_id()
    log.info("capturing run %s", run_id)

    def capture_collection(collection: Collection) -> DataFrame:
        endpoint = collection.endpoint
        source = PagedSource(
            service.fetcher(endpoint), endpoint, service.retry, connections=connections
        )
        return source.capture(
            lake.spark, run_id, lake.capture_folder(run_id, collection)
        )

    return union_by_name(
        run_concurrently(
            lake.spark, capture_collection, COLLECTIONS, 1 if connections else None
        )
    )


def ingest(
    fetches: DataFrame,
    lake: Lake,
    collections: Sequence[Collection],
    verify: bool = True,
) -> list[Manifest]:
    """Write bronze, quarantine and a manifest for each given collection in each run that fetched it."""
    fetch_periods = (
        fetches.groupBy("run_id", "endpoint")
        .agg(F.min("fetched_at"), F.max("fetched_at"))
        .collect()
    )
    run_dates: dict[str, date] = {}
    for run_id, _, started_at, _ in fetch_periods:
        run_dates[run_id] = min(run_dates.get(run_id, date.max), started_at.date())
    num_tasks = estimate_size_bytes(fetches) // _CAPTURE_BYTES_PER_TASK

    def ingest_collection(collection: Collection) -> list[Manifest]:
        def read_records(runs: Sequence[Run]) -> DataFrame:
            pages = read_pages(
                fetches.filter(
                    endpoint_filter & col("run_id").isin([run.run_id for run in runs])
                )
            )
            if 1 < num_tasks <= _SMALL_CAPTURE_TASKS:
                pages = pages.repartition(
                    min(num_tasks, lake.spark.sparkContext.defaultParallelism),
                    *PAGE_KEY,
                )
            return explode_page_records(
                filter_by_runs(pages, runs), keep_empty_pages=True
            )

        endpoint_filter = col("endpoint") == collection.endpoint
        periods = {
            Run(run_id, run_dates[run_id], FAILED): (started_at, finished_at)
            for run_id, endpoint, started_at, finished_at in fetch_periods
            if endpoint == collection.endpoint
        }
        return ingest_records(lake, collection, periods, read_records, verify)

    return [
        manifest
        for manifests in run_concurrently(lake.spark, ingest_collection, collections)
        for manifest in manifests
    ]


def ingest_records(
    lake: Lake,
    collection: Collection,
    periods: Mapping[Run, Period],
    read_records: Callable[[Sequence[Run]], DataFrame],
    verify: bool = False,
) -> list[Manifest]:
    """Validate and write one collection for the runs in ``periods`` that have no finished manifest for it.

    ``read_records`` returns those runs' records with ``run_id``, ``snapshot_date``, ``endpoint`` and
    ``fetched_at``. With ``verify``, they must come from `explode_page_records` so page completeness can be checked.
    """
    manifests = {run: lake.bronze.finished_manifest(collection, run) for run in periods}
    pending = [run for run, manifest in manifests.items() if manifest is None]
    if not pending:
        return list(manifests.values())

    with scratch_scope(lake.spark):
        validated = validate_records(read_records(pending), collection)
        actions = [
            lambda: {
                stats.run_id: stats
                for stats in _aggregate_run_stats(validated).collect()
            },
            lambda: _find_incomplete_runs(validated) if verify else set(),
            lambda: lake.bronze.write(
                collection,
                select_valid_records(validated, "snapshot_date", "run_id"),
                pending,
            ),
            lambda: lake.quarantine.write(
                collection,
                select_invalid_records(validated, "snapshot_date", "run_id"),
                pending,
            ),
        ]
        run_stats, incomplete_run_ids, *_ = run_concurrently(lake.spark, call, actions)

    for run in pending:
        manifest = _build_manifest(
            collection,
            run,
            periods[run],
            run_stats.get(run.run_id, _EMPTY_RUN_STATS),
            run.run_id in incomplete_run_ids,
        )
        manifests[run] = manifest
        lake.bronze.write_manifest(manifest)
        is_healthy = manifest.status == SUCCESS and not manifest.unexpected_fields
        log.log(logging.INFO if is_healthy else logging.WARNING, "%s", manifest)
    return list(manifests.values())


def _find_incomplete_runs(validated: DataFrame) -> set[str]:
    traversals = compute_traversal_totals(
        validated.filter(coalesce("page_position", lit(0)) == 0)
    )
    return {
        run_id
        for (run_id,) in traversals.filter("not is_whole")
        .select("run_id")
        .distinct()
        .collect()
    }


def _aggregate_run_stats(records: DataFrame) -> DataFrame:
    """Count failed pages, valid records and invalid records per run, and collect unexpected field names."""
    counts = {
        "given_up": count_if(
            ~col("delivered") if "delivered" in records.columns else lit(False)
        ),
        "valid": count_if(col("layer") == "bronze"),
        "invalid": count_if(col("layer") == "quarantine"),
    }
    by_field_set = records.groupBy("run_id", "unexpected_fields").agg(
        *[count.alias(name) for name, count in counts.items()]
    )
    by_field = by_field_set.select(
        "*", posexplode_outer("unexpected_fields").alias("index", "field")
    )
    is_first_field = coalesce("index", lit(0)) == 0
    return by_field.groupBy("run_id").agg(
        *[F.sum(when(is_first_field, col(name))).alias(name) for name in counts],
        sort_array(collect_set("field")).alias("unexpected_fields"),
    )


def _build_manifest(
    collection: Collection, run: Run, period: Period, stats: Row, is_incomplete: bool
) -> Manifest:
    if stats.given_up or is_incomplete:
        status = FAILED
    else:
        status = PARTIAL if stats.invalid else SUCCESS
    return Manifest(
        run_id=run.run_id,
        dataset=collection.name,
        endpoint=collection.endpoint,
        snapshot_date=run.snapshot_date,
        started_at=period[0],
        finished_at=period[1],
        status=status,
        records_valid=stats.valid,
        records_invalid=stats.invalid,
        unexpected_fields=stats.unexpected_fields,
        schema_version=collection.schema_version,
    )


def _ingest_captured(
    spark: SparkSession, data_dir: str, *collections: Collection
) -> tuple[Lake, list[Run]]:
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    manifests = ingest(
        read_table(spark, data_dir, "api_pages"), lake, collections, verify=False
    )
    return lake, list(
        {manifest.run_id: manifest.run for manifest in manifests}.values()
    )


def _ingest_and_read_bronze(
    spark: SparkSession, data_dir: str, collection: Collection
) -> DataFrame:
    lake, runs = _ingest_captured(spark, data_dir, collection)
    return lake.bronze.read(collection, runs).select(
        "fetch_id", "page_position", "run_id", *collection.record.names
    )


def _quarantined_fields(
    spark: SparkSession, data_dir: str, *collections: Collection
) -> DataFrame:
    lake, runs = _ingest_captured(spark, data_dir, *collections)
    records = union_by_name(
        lake.quarantine.read(collection, runs) for collection in collections
    )
    field_errors = records.select("*", inline("validation_errors"))
    return field_errors.select(
        "fetch_id", "page_position", "field_path", "endpoint", "retrieved_at", "error"
    )


def extract_paged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all captured pages, skipping failed fetches and deduplicating repeated pages."""
    return explode_page_records(
        read_pages(read_table(spark, data_dir, "api_pages"))
    ).select(
        "fetch_id",
        "page_position",
        *PAGE_KEY,
        array_size(map_keys(as_object_map(col("record")))).alias("field_count"),
        record_to_json().alias("record_json"),
    )


def extract_run_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all captured runs into a new lake and return its manifests. Only undelivered pages fail a collection."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    extract(read_table(spark, data_dir, "api_pages"), lake, verify=False)
    return lake.bronze.manifests().withColumn(
        "unexpected_fields", array_join("unexpected_fields", ",")
    )


def ingest_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate captured genres and return the bronze records."""
    return _ingest_and_read_bronze(spark, data_dir, GENRES)


def ingest_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate captured movies, including nested genres and HTTP dates, and return the bronze records."""
    display_columns = {
        "release_date": col("release_date").cast("date"),
        "genres": format_entries(col("genres")),
    }
    return _ingest_and_read_bronze(spark, data_dir, MOVIES).withColumns(display_columns)


def ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate captured ratings (exact decimals, multiple timestamp formats) and return the bronze records."""
    return _ingest_and_read_bronze(spark, data_dir, RATINGS).withColumnRenamed(
        "timestamp", "rated_at"
    )


def quarantine_catalog_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid genres and movies and return one row per field error, including within array elements."""
    return _quarantined_fields(spark, data_dir, GENRES, MOVIES)


def quarantine_rating_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid ratings and return one row per field error."""
    return _quarantined_fields(spark, data_dir, RATINGS).drop("endpoint")
