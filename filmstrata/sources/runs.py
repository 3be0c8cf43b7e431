"""Extraction run metadata and selection of each day's snapshot run."""

from __future__ import annotations

import secrets
import uuid
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, get

from filmstrata.functions.lists import array_literal
from filmstrata.sources.tables import read_table

SUCCESS = "success"
PARTIAL = "partial"
FAILED = "failed"

# A partial run fetched every record but quarantined some, so it still counts as a full snapshot.
FINISHED_STATUSES = (SUCCESS, PARTIAL)


class Run(NamedTuple):
    run_id: str
    snapshot_date: date
    status: str


def new_run_id(started_at: datetime | None = None) -> str:
    """Generate a version 7 UUID (RFC 9562), so that run IDs sort by start time."""
    timestamp_ms = int((started_at or datetime.now(UTC)).timestamp() * 1000)
    bits = (
        timestamp_ms << 80
        | 0x7 << 76
        | secrets.randbits(12) << 64
        | 0b10 << 62
        | secrets.randbits(62)
    )
    return str(uuid.UUID(int=bits))


def worst_status(statuses: Iterable[str]) -> str:
    return max(statuses, key=(SUCCESS, PARTIAL, FAILED).index, default=SUCCESS)


def list_runs(run_log_df: DataFrame) -> list[Run]:
    """List the runs in a run log, oldest first. The log has only one row per run, so it is safe to collect."""
    return sorted(Run(*row) for row in run_log_df.select(*Run._fields).collect())


def select_snapshot_runs(runs: Iterable[Run]) -> list[Run]:
    """Return the latest finished run for each date, in date order."""
    latest_by_date = {
        run.snapshot_date: run
        for run in sorted(runs)
        if run.status in FINISHED_STATUSES
    }
    return [latest_by_date[day] for day in sorted(latest_by_date)]


def read_snapshots(spark: SparkSession, data_dir: str) -> list[Run]:
    """Read the snapshot runs from the run log in ``data_dir``."""
    return select_snapshot_runs(list_runs(read_table(spark, data_dir, "ingest_runs")))


def lookup_snapshot_date(run_index: Column, runs: Sequence[Run]) -> Column:
    """Return the snapshot date of the run at ``run_index`` in ``runs``; null if out of range."""
    return get(array_literal([run.snapshot_date for run in runs], "date"), run_index)


def filter_by_runs(df: DataFrame, runs: Sequence[Run]) -> DataFrame:
    """Filter to the given runs, adding ``snapshot_date`` and the run's index in ``runs`` as ``snapshot_no``.

    The runs are embedded in the plan as literals, so the filter is pushed down to the scan and no join is needed.
    """
    run_ids = [run.run_id for run in runs]
    run_index = (
        array_position(array_literal(run_ids, "string"), col("run_id")) - 1
    ).cast("int")
    filtered_df = df.filter(col("run_id").isin(run_ids)).withColumn(
        "snapshot_no", run_index
    )
    return filtered_df.withColumn(
        "snapshot_date", lookup_snapshot_date(col("snapshot_no"), runs)
    )
