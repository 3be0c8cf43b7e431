"""Parquet tables with atomic single-table and multi-table commits.

Data is staged in a new directory and becomes visible to readers only when a versioned commit
file, which lists the directories or files of every table, is created. A job that fails before
committing leaves the tables unchanged, and each commit is a consistent snapshot of all tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from filmstrata.sources.files import HadoopFileSystem, read_parquet


class ConcurrentCommitError(RuntimeError):
    """Raised when another writer commits first. The write must be recomputed against the latest commit."""


@dataclass(frozen=True)
class Commit:
    """A snapshot of a store: each table's data paths and the version at which it was last ``changed``.

    ``marks`` lets a writer record which input it has processed, atomically with the data.
    """

    version: int = 0
    tables: dict[str, list[str]] = field(default_factory=dict)
    changed: dict[str, int] = field(default_factory=dict)
    marks: dict[str, int | str] = field(default_factory=dict)

    def rebased(self, old_root: str, new_root: str) -> Commit:
        """Return a copy rebased onto ``new_root``. Commit files use relative paths so the store can be moved."""

        def rebase_path(path: str) -> str:
            return (
                new_root + path.removeprefix(old_root)
                if path.startswith(f"{old_root}/")
                else path
            )

        return replace(
            self,
            tables={
                name: list(map(rebase_path, paths))
                for name, paths in self.tables.items()
            },
        )


class TableStore:
    """A single-writer store of tables under one root. Committed directories are never modified or deleted."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.files = HadoopFileSystem(spark)
        self.root = self.files.absolute(root)

    def head(self) -> Commit:
        """Return the latest commit."""
        # Versions are contiguous, so exponential search finds the latest without listing the whole commit log.
        latest_version, step = 0, 1
        while step:
            if self.files.exists(self._commit_path(latest_version + step)):
                latest_version = latest_version + step
                step = step * 2
            else:
                step //= 2
        return self.at(latest_version)

    def at(self, version: int) -> Commit:
        """Return the commit at the given version."""
        commit = (
            Commit(**self.files.read_json(self._commit_path(version)))
            if version
            else Commit()
        )
        return commit.rebased(".", self.root)

    def read(self, name: str, schema: str, commit: Commit | None = None) -> DataFrame:
        """Read a table as of ``commit`` (default: latest). A missing table returns an empty DataFrame."""
        return read_parquet(
            self.spark, schema, *(commit or self.head()).tables.get(name, [])
        )

    def stage(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        """Write ``rows`` to a new directory and return its path. The data is not visible until committed."""
        staged_dir = f"{self.root}/{name}/{uuid.uuid4().hex}"
        rows.write.partitionBy(*partition_by).parquet(staged_dir)
        return staged_dir

    def publish(
        self,
        base: Commit,
        tables: Mapping[str, list[str]],
        marks: Mapping[str, int | str] | None = None,
    ) -> Commit:
        """Commit the given paths as the contents of their tables, provided ``base`` is still the latest commit."""
        version = base.version + 1
        table_versions = base.changed | dict.fromkeys(tables, version)
        commit = Commit(
            version,
            {**base.tables, **tables},
            table_versions,
            {**base.marks, **(marks or {})},
        )
        try:
            self.files.create_json(
                self._commit_path(commit.version),
                asdict(commit.rebased(self.root, ".")),
            )
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"version {commit.version} of {self.root} exists already"
            ) from error
        return commit

    def replace(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table with ``rows`` and return the committed data."""
        commit = self.publish(
            self.head(), {name: [self.stage(name, rows, partition_by)]}
        )
        return self.read(name, rows.schema.toDDL(), commit).select(*rows.columns)

    def unlisted_folders(self, kept_versions: int = 1) -> list[str]:
        """List data directories that no retained commit references: expired versions and orphaned writes.

        A retention job may delete them while no writer is active.
        """
        latest_version = self.head().version
        commits = map(
            self.at,
            range(max(latest_version - kept_versions, 0) + 1, latest_version + 1),
        )
        referenced_paths = {
            path
            for commit in commits
            for paths in commit.tables.values()
            for path in paths
        }
        depth = self.root.count("/") + 3
        referenced_dirs = {
            "/".join(path.split("/")[:depth]) for path in referenced_paths
        }
        return [
            path
            for path in self.files.glob(f"{self.root}/*/{'[0-9a-f]' * 32}")
            if path not in referenced_dirs
        ]

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:012d}.json"
