"""Command-line interface: one command per step, plus ``run`` for extract, clean and load together.

Credentials are read from environment variables to keep them out of process listings. The exit status
is 1 if a collection failed or a batch was rejected.
"""

from __future__ import annotations

import argparse
import json
import logging
import os
import pkgutil
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstrata.model import STAR_SCHEMA
from filmstrata.operators.paging import DEFAULT_PAGE_SIZE, get_page
from filmstrata.plans.clean import clean
from filmstrata.plans.elt import finish_run
from filmstrata.plans.extract import capture_service, extract, run_status
from filmstrata.plans.gold import publish_rating_mart, publish_reports
from filmstrata.plans.load import load, load_database
from filmstrata.plans.prepare import SOURCE_SCHEMAS, is_ready, prepare_source
from filmstrata.plans.replay import replay
from filmstrata.plans.source_rows import extract_source
from filmstrata.session import build_session
from filmstrata.sources.files import read_parquet, write_table
from filmstrata.sources.lake import Lake, Manifest
from filmstrata.sources.ndjson import MAX_FILE_SIZE
from filmstrata.sources.pages import FETCH_SCHEMA
from filmstrata.sources.runs import FAILED, select_snapshot_runs
from filmstrata.sources.service import Service
from filmstrata.sources.sql_database import SqlDatabase
from filmstrata.sources.store import TableStore
from filmstrata.sources.warehouse import LOADED, Warehouse

SERVICE_CREDENTIALS = ("FILMSTRATA_SERVICE_USER", "FILMSTRATA_SERVICE_PASSWORD")
DATABASE_CREDENTIALS = {
    "user": "FILMSTRATA_DATABASE_USER",
    "password": "FILMSTRATA_DATABASE_PASSWORD",
}

_PATH_ARGUMENT_HELP = {
    "movies": "CSV file or folder of the metadata export",
    "ratings": "CSV file or folder of the ratings export",
    "source": "folder of the source tables",
    "service": "base URL of the live service",
    "pages": "Parquet table of fetches that were captured earlier",
    "lake": "root folder of the lake",
    "warehouse": "folder of the Parquet warehouse",
    "jdbc-url": "URL of a PostgreSQL or Derby database",
    "tables": "folder that holds the input tables",
    "output": "new folder for the result",
}


def _print_json_lines(records: Iterable[Mapping[str, object]]) -> None:
    for record in records:
        print(json.dumps(record, default=str, ensure_ascii=False))


def _run_extraction(
    lake: Lake, arguments: argparse.Namespace, newest_only: bool = False
) -> list[Manifest]:
    if arguments.pages:
        fetches_df = read_parquet(lake.spark, FETCH_SCHEMA, arguments.pages)
        run_id = arguments.run_id or (
            fetches_df.agg(F.max("run_id")).first()[0] if newest_only else None
        )
        return extract(
            fetches_df.filter(fetches_df.run_id == run_id) if run_id else fetches_df,
            lake,
        )
    if arguments.source:
        source = TableStore(lake.spark, arguments.source)
        if not is_ready(source):
            raise SystemExit(
                f"{arguments.source} is not ready; run the prepare command first"
            )
        return extract_source(
            lake,
            **{
                name: source.read(name, schema)
                for name, schema in SOURCE_SCHEMAS.items()
            },
        )
    if missing_env_vars := [
        name for name in SERVICE_CREDENTIALS if name not in os.environ
    ]:
        raise SystemExit(
            f"set {' and '.join(missing_env_vars)} to sign in to the service"
        )
    service = Service(arguments.service).sign_in(
        *(os.environ[name] for name in SERVICE_CREDENTIALS)
    )
    return extract(
        capture_service(service, lake, arguments.run_id, arguments.connections), lake
    )


def _prepare(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    """Build the source tables from the CSV exports, unless they are ready."""
    _print_json_lines(
        [
            {
                "action": prepare_source(
                    spark, arguments.movies, arguments.ratings, arguments.source
                )
            }
        ]
    )
    return True


def _extract(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    """Validate the service's pages and write the records to bronze or quarantine, with manifests."""
    manifests = _run_extraction(
        Lake(spark, arguments.lake, arguments.max_file_size), arguments
    )
    _print_json_lines(map(asdict, manifests))
    manifests_by_run = (
        [m for m in manifests if m.run_id == run_id]
        for run_id in {m.run_id for m in manifests}
    )
    return FAILED not in map(run_status, manifests_by_run)


def _replay(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    """Revalidate quarantined records from all runs against the latest schema version."""
    lake = Lake(spark, arguments.lake)
    _print_json_lines(map(asdict, replay(lake, lake.bronze.runs())))
    return True


def _clean(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    """Clean the bronze snapshots missing from silver, or those for the given dates."""
    lake = Lake(spark, arguments.lake)
    snapshots = [
        run
        for run in select_snapshot_runs(lake.bronze.runs())
        if (
            run.snapshot_date in arguments.date
            if arguments.date
            else lake.silver.snapshot_of(run) is None
        )
    ]
    _print_json_lines(
        row._asdict()
        for row in clean(lake.bronze, lake.silver, snapshots, arguments.skip_unreadable)
    )
    return True


def _load(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    """Upsert silver snapshots into the Parquet warehouse or into a SQL database."""
    silver = Lake(spark, arguments.lake).silver
    snapshots = None
    if arguments.date:
        snapshots = [
            snapshot
            for snapshot in silver.snapshots()
            if snapshot.snapshot_date in arguments.date
        ]
    if arguments.warehouse:
        report = load(silver, Warehouse(spark, arguments.warehouse), snapshots)
    else:
        credentials = {
            key: os.environ[name]
            for key, name in DATABASE_CREDENTIALS.items()
            if name in os.environ
        }
        report = load_database(
            silver, SqlDatabase(spark, arguments.jdbc_url, credentials), snapshots
        )
    _print_json_lines(row._asdict() for row in report)
    return all(row.outcome == LOADED for row in report)


def _run(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    """Extract, clean and load one run. To resume an interrupted run, pass its --run-id."""
    lake = Lake(spark, arguments.lake, arguments.max_file_size)
    report = finish_run(
        _run_extraction(lake, arguments, newest_only=True),
        lake,
        Warehouse(spark, arguments.warehouse),
    )
    _print_json_lines(
        [*map(asdict, report.manifests), *(row._asdict() for row in report.loads)]
    )
    return report.succeeded


def _publish(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    """Publish the dashboard's reports and its wide ratings table into the gold layer."""
    warehouse = Warehouse(spark, arguments.warehouse)
    gold = TableStore(spark, f"{arguments.lake}/gold")
    publish_reports(warehouse, gold)
    publish_rating_mart(gold, *warehouse.read_all(STAR_SCHEMA))
    _print_json_lines(
        {"table": name, "folders": folders}
        for name, folders in gold.head().tables.items()
    )
    return True


def _page(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    """Print one page of a warehouse table, ordered by its key."""
    (table,) = (table for table in STAR_SCHEMA if table.name == arguments.table)
    table_df = Warehouse(spark, arguments.warehouse).read(table)
    _print_json_lines(
        get_page(table_df, table.key, arguments.limit, arguments.offset)
        .toArrow()
        .to_pylist()
    )
    return True


def _query(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    """Run a built-in query on a folder of tables and write the result as Parquet."""
    result_df = write_table(
        arguments.function(spark, arguments.tables), arguments.output
    )
    _print_json_lines([{"output": arguments.output, "rows": result_df.count()}])
    return True


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    try:
        return pkgutil.resolve_name(f"filmstrata.{name}")
    except (AttributeError, ImportError):
        raise argparse.ArgumentTypeError(f"there is no query {name}") from None


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="filmstrata", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(step=handler)
        for option in path_options:
            subparser.add_argument(
                f"--{option}", required=True, help=_PATH_ARGUMENT_HELP[option]
            )
        return subparser

    def add_exclusive_options(
        subparser: argparse.ArgumentParser, *path_options: str
    ) -> None:
        group = subparser.add_mutually_exclusive_group(required=True)
        for option in path_options:
            group.add_argument(f"--{option}", help=_PATH_ARGUMENT_HELP[option])

    add_command("prepare", _prepare, "movies", "ratings", "source")
    extract_parser = add_command("extract", _extract, "lake")
    clean_parser = add_command("clean", _clean, "lake")
    load_parser = add_command("load", _load, "lake")
    run_parser = add_command("run", _run, "lake", "warehouse")
    add_command("publish", _publish, "lake", "warehouse")
    add_command("replay", _replay, "lake")
    page_parser = add_command("page", _page, "warehouse")
    query_parser = add_command("query", _query, "tables", "output")

    for subparser in (extract_parser, run_parser):
        add_exclusive_options(subparser, "service", "pages", "source")
        subparser.add_argument(
            "--run-id", help="the run to resume at --service, or to pick from --pages"
        )
        subparser.add_argument(
            "--connections", type=int, help="the most requests in flight at once"
        )
        subparser.add_argument(
            "--max-file-size",
            type=int,
            default=MAX_FILE_SIZE,
            help="characters in a bronze file",
        )
    for snapshot_parser in (clean_parser, load_parser):
        snapshot_parser.add_argument(
            "--date",
            type=date.fromisoformat,
            action="append",
            help="a snapshot date; repeatable",
        )
    clean_parser.add_argument(
        "--skip-unreadable",
        action="store_true",
        help="leave out damaged files instead of failing",
    )
    add_exclusive_options(load_parser, "warehouse", "jdbc-url")
    page_parser.add_argument("table", choices=[table.name for table in STAR_SCHEMA])
    page_parser.add_argument("--limit", type=int, default=DEFAULT_PAGE_SIZE)
    page_parser.add_argument("--offset", type=int, default=0)
    query_parser.add_argument(
        "function",
        type=_resolve_query,
        help="for example plans.gold.gold_user_activity",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("filmstrata").setLevel(logging.INFO)
    return 0 if arguments.step(spark or build_session(), arguments) else 1
