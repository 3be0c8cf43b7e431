"""End-to-end ELT pipeline for a single run: extract, clean, load."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from filmstrata.model import STAR_SCHEMA
from filmstrata.plans.clean import clean
from filmstrata.plans.extract import extract, run_status
from filmstrata.plans.gold import movie_overview
from filmstrata.plans.load import LoadedTable, load, open_warehouse
from filmstrata.session import new_scratch_path
from filmstrata.sources.lake import Lake, Manifest
from filmstrata.sources.runs import FAILED, worst_status
from filmstrata.sources.tables import read_table
from filmstrata.sources.warehouse import LOADED, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    manifests: list[Manifest]
    loads: list[LoadedTable] = field(default_factory=list)

    @property
    def succeeded(self) -> bool:
        """Whether all four tables were loaded."""
        return bool(self.loads) and all(
            table_load.outcome == LOADED for table_load in self.loads
        )


def run_elt(
    fetches: DataFrame,
    lake: Lake,
    warehouse: Warehouse,
    run_id: str | None = None,
    verify: bool = True,
) -> RunReport:
    """Process one captured run (the latest by default) through bronze and silver into the warehouse.

    Each stage reads only the previous stage's persisted output and skips completed work, so repeating
    the call resumes an interrupted run. If any collection failed or is missing, nothing is cleaned or
    loaded. With ``verify=False``, the capture is assumed complete unless a page was never fetched successfully.
    """
    if run_id is None:
        (run_id,) = fetches.agg(F.max("run_id")).first()
    manifests = extract(fetches.filter(col("run_id") == lit(run_id)), lake, verify)
    return finish_run(manifests, lake, warehouse, verify)


def finish_run(
    manifests: list[Manifest], lake: Lake, warehouse: Warehouse, verify: bool = True
) -> RunReport:
    """Clean and load the extracted run described by ``manifests``; see `run_elt`."""
    warehouse.create(STAR_SCHEMA)
    status = (
        run_status(manifests)
        if verify
        else worst_status(manifest.status for manifest in manifests)
    )
    if not manifests or status == FAILED:
        log.warning("the run is incomplete and is not loaded")
        return RunReport(manifests)

    run = manifests[0].run
    if lake.silver.snapshot_of(run) is None:
        clean(lake.bronze, lake.silver, [run])
    return RunReport(
        manifests, load(lake.silver, warehouse, [lake.silver.snapshot_of(run)])
    )


def elt_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest capture into the existing warehouse and return every movie with its genres and ratings."""
    warehouse = open_warehouse(spark, data_dir)
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    run_elt(read_table(spark, data_dir, "api_pages"), lake, warehouse, verify=False)
    return movie_overview(*warehouse.read_all(STAR_SCHEMA))
