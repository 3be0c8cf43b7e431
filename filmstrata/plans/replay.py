"""Replay quarantined records after a schema change, recovering those that are now valid without refetching."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_min, col, concat, left, length, lit

from filmstrata.functions.lists import format_key
from filmstrata.model import COLLECTIONS_V2, FACT_RATING, RATINGS, Collection
from filmstrata.operators.frames import conform_to_schema, union_by_name
from filmstrata.plans.extract import extract, ingest_records
from filmstrata.session import run_concurrently, new_scratch_path
from filmstrata.sources.lake import Lake, Manifest
from filmstrata.sources.pages import parse_bodies, explode_page_records
from filmstrata.sources.runs import Run
from filmstrata.sources.tables import read_table

OUTCOME_SCHEMA = (
    "fetch_id bigint, page_position int, run_id string, dataset string, outcome string, row_key string, "
    "field_path string, error string, value_json string, message string"
)


def _schema_version_suffix(collection: Collection) -> str:
    return f".v{collection.schema_version}"


def get_replay_run(run: Run, collection: Collection) -> Run:
    """Return the run that stores the replay of ``run`` for the collection's schema version. It is not a snapshot."""
    return run._replace(run_id=run.run_id + _schema_version_suffix(collection))


def replay(
    lake: Lake, runs: Sequence[Run], collections: Sequence[Collection] = COLLECTIONS_V2
) -> list[Manifest]:
    """Revalidate the quarantined records of ``runs`` against the schemas of ``collections``.

    Valid records are written to bronze and invalid ones to quarantine with their new errors, both under
    the run returned by `get_replay_run`. The original directories are not modified, and completed replays are skipped.
    """
    now = datetime.now(UTC).replace(tzinfo=None)

    def replay_collection(collection: Collection) -> list[Manifest]:
        original_by_replay = {get_replay_run(run, collection): run for run in runs}

        def read_quarantined_records(pending_runs: Sequence[Run]) -> DataFrame:
            quarantined = lake.quarantine.read(
                collection, [original_by_replay[run] for run in pending_runs]
            ).select(
                concat("run_id", lit(_schema_version_suffix(collection))).alias(
                    "run_id"
                ),
                "snapshot_date",
                "endpoint",
                col("retrieved_at").alias("fetched_at"),
                "seq",
                "fetch_id",
                col("page_position").alias("first_position"),
                concat(lit('{"data":['), "record", lit("]}")).alias("body"),
            )
            return explode_page_records(parse_bodies(quarantined)).withColumn(
                "page_position", col("first_position")
            )

        return ingest_records(
            lake,
            collection,
            dict.fromkeys(original_by_replay, (now, now)),
            read_quarantined_records,
        )

    return [
        manifest
        for manifests in run_concurrently(lake.spark, replay_collection, collections)
        for manifest in manifests
    ]


def replay_outcomes(
    lake: Lake, runs: Sequence[Run], collections: Sequence[Collection] = COLLECTIONS_V2
) -> DataFrame:
    """Return each replayed record as "recovered" with its key, or "kept" in quarantine with its first error by path."""

    def read_outcomes(collection: Collection) -> DataFrame:
        replay_runs = [get_replay_run(run, collection) for run in runs]
        key = format_key(FACT_RATING.key if collection.name == RATINGS.name else ["id"])
        recovered = lake.bronze.read(collection, replay_runs).withColumns(
            {"outcome": lit("recovered"), "row_key": key}
        )
        quarantined = lake.quarantine.read(collection, replay_runs).withColumn(
            "first", array_min("validation_errors")
        )
        quarantined = quarantined.select("*", "first.*", lit("kept").alias("outcome"))
        original_run_id = left(
            "run_id", length("run_id") - len(_schema_version_suffix(collection))
        )
        outcomes = union_by_name(
            conform_to_schema(df, OUTCOME_SCHEMA) for df in (recovered, quarantined)
        )
        return outcomes.withColumns(
            {"run_id": original_run_id, "dataset": lit(collection.name)}
        )

    return union_by_name(map(read_outcomes, collections))


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all captured runs, replay their quarantined records under schema version 2 and return the outcomes."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    extract(read_table(spark, data_dir, "api_pages"), lake, verify=False)
    replay(lake, lake.bronze.runs())
    return replay_outcomes(lake, lake.bronze.runs())
