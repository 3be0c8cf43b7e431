"""Folder layout and layers of the data lake.

    capture/run_id=<run>/<collection>/                all raw API responses
    bronze/<collection>/date=<day>/run_id=<run>/      valid records and manifest.json
    bronze/_runs/                                     one metadata file per run, written last
    quarantine/<collection>/date=<day>/run_id=<run>/  invalid records with their errors
    silver/<table>/date=<day>/                        the cleaned star schema for that day's snapshot
    silver/_snapshots/                                one metadata file per cleaned day

Data is written before the metadata file that commits it, and readers rely on the metadata. A folder
replaced by a rerun is archived under its layer's ``_replaced``.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, from_json, left, length, lit, split

from filmstrata.functions.json_values import ANY_STRING_LENGTH
from filmstrata.model import STAR_SCHEMA, Collection
from filmstrata.operators.constraints import Table
from filmstrata.operators.frames import conform_to_schema, union_by_name
from filmstrata.operators.validation import ERROR_LIST_TYPE
from filmstrata.session import partitioned_writer
from filmstrata.sources.files import (
    HadoopFileSystem,
    create_empty_table,
    partition_folder,
)
from filmstrata.sources.ndjson import MAX_FILE_SIZE, NdjsonScan, write_ndjson
from filmstrata.sources.runs import FINISHED_STATUSES, Run

# Optional bronze columns that order records within a run: a sequence number, or a fetch ID and page position.
INGEST_ORDER_SCHEMA = "seq bigint, fetch_id bigint, page_position int"

# The fields that precede the raw record in a quarantine line.
_QUARANTINE_METADATA_SCHEMA = f"endpoint string, retrieved_at string, validation_errors {ERROR_LIST_TYPE}, {INGEST_ORDER_SCHEMA}"

MANIFEST_SCHEMA = (
    "run_id string, dataset string, layer string, endpoint string, snapshot_date date, "
    "started_at timestamp_ntz, finished_at timestamp_ntz, status string, records_valid bigint, "
    "records_invalid bigint, unexpected_fields array<string>, schema_version int"
)


class UnfinishedRunError(RuntimeError):
    """Raised when a run's data is requested but has no finished manifest."""


@dataclass(frozen=True)
class Manifest:
    """The result of ingesting one collection in one run."""

    run_id: str
    dataset: str
    endpoint: str
    snapshot_date: date
    started_at: datetime
    finished_at: datetime | None
    status: str
    records_valid: int
    records_invalid: int | None
    unexpected_fields: Sequence[str] = ()
    layer: str = "bronze"
    schema_version: int = 1

    @property
    def run(self) -> Run:
        return Run(self.run_id, self.snapshot_date, self.status)


def _run_folder(dataset: str, run: Run) -> str:
    return (
        f"{dataset}/date={run.snapshot_date}/{partition_folder('run_id', run.run_id)}"
    )


class RunPartitionedLayer:
    """A gzip NDJSON layer with one folder per collection and run, in files bounded by ``max_file_size`` characters."""

    embedded: str | None = None

    def __init__(
        self, spark: SparkSession, root: str, max_file_size: int = MAX_FILE_SIZE
    ) -> None:
        self.spark = spark
        self.root = root
        self.max_file_size = max_file_size
        self.files = HadoopFileSystem(spark)

    def folder(self, dataset: str, run: Run) -> str:
        return f"{self.root}/{_run_folder(dataset, run)}"

    def write(self, collection: Collection, df: DataFrame, runs: Sequence[Run]) -> None:
        """Overwrite only the partitions of ``runs`` with ``df``. No file is written for a run without rows."""
        with self.files.staged_for(
            self.root, [_run_folder(collection.name, run) for run in runs]
        ) as staging:
            output_df = df.withColumnRenamed("snapshot_date", "date")
            write_ndjson(
                output_df,
                f"{staging}/{collection.name}",
                ["date", "run_id"],
                self.max_file_size,
                self.embedded,
            )

    def _scan(
        self, collection: Collection, runs: Sequence[Run], schema: str
    ) -> NdjsonScan:
        folders = [self.folder(collection.name, run) for run in runs]
        return NdjsonScan(
            self.spark,
            [folder for folder in folders if self.files.exists(folder)],
            schema,
            partitions="date date, run_id string",
            base=f"{self.root}/{collection.name}",
        )


class Quarantine(RunPartitionedLayer):
    """Raw records that failed schema validation, with all their errors."""

    embedded = "record"

    def read(self, collection: Collection, runs: Sequence[Run]) -> DataFrame:
        lines_df = self._scan(collection, runs, _QUARANTINE_METADATA_SCHEMA).lines()
        return parse_quarantine_records(lines_df).withColumnRenamed(
            "date", "snapshot_date"
        )


def parse_quarantine_records(lines_df: DataFrame) -> DataFrame:
    """Parse quarantine lines. The trailing ``record`` field is split off as text to preserve numeric precision."""
    metadata, record = (
        split("value", f',"{Quarantine.embedded}":', 2)[index] for index in (0, 1)
    )
    fields = from_json(
        concat(metadata, lit("}")),
        _QUARANTINE_METADATA_SCHEMA,
        {"mode": "FAILFAST", **ANY_STRING_LENGTH},
    )
    parsed_df = lines_df.withColumns(
        {"_head": fields, "record": left(record, length(record) - 1)}
    ).select("_head.*", "*")
    return parsed_df.withColumn(
        "retrieved_at", col("retrieved_at").cast("timestamp_ntz")
    ).drop("_head", "value")


class Bronze(RunPartitionedLayer):
    """The valid records of every run, with a manifest per collection and a metadata file per run."""

    def scan(self, collection: Collection, runs: Sequence[Run]) -> NdjsonScan:
        """Return a scan of the given runs' data files, finished or not. No other run's folder is listed."""
        return self._scan(
            collection, runs, f"{collection.bronze_schema}, {INGEST_ORDER_SCHEMA}"
        )

    def read(
        self, collection: Collection, runs: Sequence[Run], skip_unreadable: bool = False
    ) -> DataFrame:
        return (
            self.scan(collection, runs)
            .records(skip_unreadable)
            .withColumnRenamed("date", "snapshot_date")
        )

    def manifest_path(self, dataset: str, run: Run) -> str:
        return f"{self.folder(dataset, run)}/manifest.json"

    def write_manifest(self, manifest: Manifest) -> None:
        self.files.put_json(
            self.manifest_path(manifest.dataset, manifest.run), asdict(manifest)
        )

    def finished_manifest(self, collection: Collection, run: Run) -> Manifest | None:
        """Return the collection's manifest, or None if the run has not finished that collection."""
        path = self.manifest_path(collection.name, run)
        document = self.files.read_json(path) if self.files.exists(path) else {}
        if document.get("status") not in FINISHED_STATUSES:
            return None
        timestamps = {
            name: datetime.fromisoformat(document[name])
            for name in ("started_at", "finished_at")
            if document[name]
        }
        return Manifest(
            **{**document, **timestamps, "snapshot_date": run.snapshot_date}
        )

    def promised_records(self, collection: Collection, run: Run) -> int:
        """Return the valid record count from a finished run's manifest, or 0 if it never fetched the collection."""
        if manifest := self.finished_manifest(collection, run):
            return manifest.records_valid
        if run.status not in FINISHED_STATUSES or self.files.exists(
            self.folder(collection.name, run)
        ):
            raise UnfinishedRunError(
                f"run {run.run_id} has no finished manifest for {collection.name}"
            )
        return 0

    def manifests(self) -> DataFrame:
        """Read all manifests into a DataFrame."""
        pattern = f"{self.root}/*/date=*/run_id=*/manifest.json"
        if not self.files.glob(pattern):
            return create_empty_table(self.spark, MANIFEST_SCHEMA)
        return self.spark.read.schema(MANIFEST_SCHEMA).json(
            pattern, multiLine=True, mode="FAILFAST"
        )

    def record_run(self, run: Run) -> None:
        self.files.put_json(
            f"{self.root}/_runs/{partition_folder('run_id', run.run_id)}.json",
            run._asdict(),
        )

    def runs(self) -> list[Run]:
        """List the runs that recorded a final status, oldest first. Killed runs are not included."""
        documents = map(
            self.files.read_json, self.files.glob(f"{self.root}/_runs/run_id=*.json")
        )
        return sorted(
            Run(doc["run_id"], date.fromisoformat(doc["snapshot_date"]), doc["status"])
            for doc in documents
        )


@dataclass(frozen=True)
class SilverSnapshot:
    """A silver snapshot date and its source run. ``batch_id`` is "<date>/<uuid>", regenerated on every rebuild."""

    snapshot_date: date
    run_id: str
    batch_id: str
    row_counts: dict[str, int]


class Silver:
    """The cleaned star schema for every snapshot date, stored as Snappy-compressed Parquet."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.files = HadoopFileSystem(spark)

    def write(self, table: Table, df: DataFrame, dates: Sequence[date]) -> None:
        """Overwrite only the partitions of ``dates``. A date without rows is written as an empty table."""
        output_df = conform_to_schema(
            df.withColumnRenamed("snapshot_date", "date"), f"{table.schema}, date date"
        )
        folders = [f"{table.name}/date={day}" for day in dates]
        with self.files.staged_for(self.root, folders) as staging:
            partitioned_writer(output_df, ["date"]).parquet(
                f"{staging}/{table.name}", compression="snappy"
            )
            for folder in folders:
                if not self.files.exists(f"{staging}/{folder}"):
                    create_empty_table(self.spark, table.schema).write.parquet(
                        f"{staging}/{folder}", compression="snappy"
                    )

    def read(self, table: Table, dates: Sequence[date]) -> DataFrame:
        """Read ``snapshot_date`` and the table's columns for the given dates."""
        if not dates:
            return create_empty_table(self.spark, f"snapshot_date date, {table.schema}")
        base_path = f"{self.root}/{table.name}"
        reader = self.spark.read.schema(f"{table.schema}, date date").option(
            "basePath", base_path
        )
        df = reader.parquet(*[f"{base_path}/date={day}" for day in dates])
        return df.select(col("date").alias("snapshot_date"), *table.columns)

    @contextmanager
    def replacing(self, runs: Sequence[Run]) -> Iterator[list[date]]:
        """Unpublish the runs' dates while the caller writes all their tables, then publish them with row counts."""
        dates = [run.snapshot_date for run in runs]
        for day in dates:
            self.files.withdraw_json(self._document_path(day))
        yield dates
        counts = count_by_date(
            {table.name: self.read(table, dates) for table in STAR_SCHEMA}
        )
        for run in runs:
            row_counts = {
                table.name: counts[table.name, run.snapshot_date]
                for table in STAR_SCHEMA
            }
            batch_id = f"{run.snapshot_date}/{uuid.uuid4().hex}"
            snapshot = SilverSnapshot(
                run.snapshot_date, run.run_id, batch_id, row_counts
            )
            self.files.put_json(
                self._document_path(run.snapshot_date), asdict(snapshot)
            )

    def snapshots(self) -> list[SilverSnapshot]:
        """List the fully written snapshots in date order."""
        return self._released("*")

    def snapshot_of(self, run: Run) -> SilverSnapshot | None:
        """Return the published snapshot for the run's date if it was built from this run, otherwise None."""
        return next(
            (
                snapshot
                for snapshot in self._released(run.snapshot_date)
                if snapshot.run_id == run.run_id
            ),
            None,
        )

    def _released(self, date_pattern: date | str) -> list[SilverSnapshot]:
        documents = map(
            self.files.read_json, self.files.glob(self._document_path(date_pattern))
        )
        return [
            SilverSnapshot(
                **doc | {"snapshot_date": date.fromisoformat(doc["snapshot_date"])}
            )
            for doc in documents
        ]

    def _document_path(self, day: date | str) -> str:
        return f"{self.root}/_snapshots/date={day}.json"


def count_by_date(dfs_by_name: Mapping[str, DataFrame]) -> Counter[tuple[str, date]]:
    """Count the rows of each named DataFrame per ``snapshot_date`` in a single job."""
    union_df = union_by_name(
        df.select(lit(name).alias("name"), "snapshot_date")
        for name, df in dfs_by_name.items()
    )
    return Counter(
        {
            (name, day): count
            for name, day, count in union_df.groupBy("name", "snapshot_date")
            .count()
            .collect()
        }
    )


class Lake:
    """All layers under one root. ``max_file_size`` limits bronze and quarantine file sizes, in characters."""

    def __init__(
        self, spark: SparkSession, root: str, max_file_size: int = MAX_FILE_SIZE
    ) -> None:
        self.spark = spark
        self.root = root
        self.bronze = Bronze(spark, f"{root}/bronze", max_file_size)
        self.quarantine = Quarantine(spark, f"{root}/quarantine", max_file_size)
        self.silver = Silver(spark, f"{root}/silver")

    def capture_folder(self, run_id: str, collection: Collection) -> str:
        return f"{self.root}/capture/{partition_folder('run_id', run_id)}/{collection.name}"
