"""Copy-on-write tables with unique keys: a change rewrites only the files that contain a changed row.

New files are clustered by key, so a batch with a narrow key range touches few files, and key lookups
can skip the rest using Parquet statistics.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count_if,
    crc32,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import StructType

from filmstrata.operators.frames import first_per_key
from filmstrata.operators.joins import estimate_memory_bytes, fits_broadcast
from filmstrata.operators.merge import DELETED, INSERTED, UNCHANGED, UPDATED, upsert
from filmstrata.session import TASK_BYTES, estimate_size_bytes, materialize
from filmstrata.sources.files import read_parquet
from filmstrata.sources.store import Commit, TableStore

FILE_BYTES = 128 << 20

_CHANGE_TYPES = (INSERTED, UPDATED, DELETED, UNCHANGED)
# Minimum table-to-batch size ratio at which a key lookup is preferred to shuffling the table.
_SMALL_BATCH = 8


class ChangeSet(NamedTuple):
    """The materialized changed ``rows``, the ``counts`` per change type, and the tags of the affected files."""

    rows: DataFrame
    counts: Counter[str]
    file_tags: frozenset[int]


@dataclass(frozen=True)
class KeyedTable:
    """A `TableStore` table with a target file size of ``file_bytes``, capped at what one task should sort."""

    store: TableStore
    name: str
    schema: str
    key: Sequence[str]
    file_bytes: int = FILE_BYTES

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def read(self, commit: Commit | None = None) -> DataFrame:
        return self.store.read(self.name, self.schema, commit).select(*self.columns)

    def located(self, commit: Commit) -> DataFrame:
        """Read the table with ``file_tag``, a hash of each row's file name. Collisions only cause extra rewrites."""
        df = self.store.read(self.name, self.schema, commit)
        file_name = (
            col("_metadata.file_name") if commit.tables.get(self.name) else lit("")
        )
        return df.select(
            *self.columns, crc32(file_name.cast("binary")).alias("file_tag")
        )

    def near(self, batch_df: DataFrame, commit: Commit) -> DataFrame | None:
        """Look up the `located` rows matching a batch's keys without a shuffle. Return None if the batch is large."""
        target_df = self.located(commit)
        keys_df = batch_df.select(*self.key)
        if estimate_size_bytes(keys_df) * _SMALL_BATCH > estimate_size_bytes(
            target_df
        ) or not fits_broadcast(keys_df):
            return None
        min_key, max_key = keys_df.agg(F.min(self.key[0]), F.max(self.key[0])).first()
        in_range_df = target_df.filter(
            col(self.key[0]).between(lit(min_key), lit(max_key))
        )
        return in_range_df.join(broadcast(keys_df), list(self.key), "left_semi").select(
            *target_df.columns
        )

    def compare(self, target_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        """Return the `upsert` of a batch into target rows read with `located`."""
        return upsert(target_df, batch_df, self.key, carried=["file_tag"])

    def replace(self, target_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        """Like `compare`, but mark target rows whose key is missing from ``batch_df`` as deleted."""
        change = when(col("batch_copies") == 0, DELETED).otherwise(col("change"))
        return self.compare(target_df, batch_df).withColumn("change", change)

    def record(
        self, diff_df: DataFrame, extra_conditions: Mapping[str, Column] | None = None
    ) -> ChangeSet:
        """Materialize the changed rows, counting each change type and any extra conditions in the same pass."""
        observation = Observation()
        is_changed = col("change") != UNCHANGED
        conditions = {
            change: col("change") == change for change in _CHANGE_TYPES
        } | dict(extra_conditions or {})
        counts = [
            count_if(condition).alias(name) for name, condition in conditions.items()
        ]
        tags = collect_set(when(is_changed, col("file_tag"))).alias("tags")
        changes_df = materialize(
            diff_df.observe(observation, tags, *counts).filter(is_changed), "changes"
        )
        metrics = Counter(observation.get)
        return ChangeSet(changes_df, metrics, frozenset(metrics.pop("tags")))

    def stage(self, base_commit: Commit, changes: ChangeSet) -> dict[str, list[str]]:
        """Rewrite the affected files with the changes applied, and return the table's entry for the next commit."""
        spark = self.store.spark
        paths = base_commit.tables.get(self.name, [])
        if not any(changes.counts[change] for change in (INSERTED, UPDATED, DELETED)):
            return {self.name: paths}
        retained_paths, affected_files = self._sort_out(paths, changes.file_tags)
        df = changes.rows.select(*self.columns, "change")
        df = df.unionByName(
            read_parquet(spark, self.schema, *affected_files), allowMissingColumns=True
        )

        # One task sorts all rows of a file, and compressed size does not bound their memory use.
        num_files = math.ceil(
            max(
                estimate_size_bytes(df) / self.file_bytes,
                estimate_memory_bytes(df) / TASK_BYTES,
            )
        )
        clustered_df = (
            df.repartitionByRange(num_files, *self.key)
            if num_files > 1
            else df.coalesce(1)
        )
        latest_df = first_per_key(clustered_df, self.key, [isnull("change")]).filter(
            ~col("change").eqNullSafe(DELETED)
        )
        return {
            self.name: [
                *retained_paths,
                self.store.stage(self.name, latest_df.select(*self.columns)),
            ]
        }

    def _sort_out(
        self, paths: list[str], tags: frozenset[int]
    ) -> tuple[list[str], list[str]]:
        """Return the paths to retain and the files to rewrite. An unaffected folder is retained as a single path."""
        if not tags:
            return paths, []
        is_affected = {
            unquote(uri).replace(":///", ":/", 1): zlib.crc32(
                uri.rpartition("/")[2].encode()
            )
            in tags
            for uri in read_parquet(self.store.spark, self.schema, *paths).inputFiles()
        }
        files_by_path: dict[str, list[str]] = {path: [] for path in paths}
        for file in sorted(is_affected):
            prefix = file
            while prefix and prefix not in files_by_path:
                prefix = prefix.rpartition("/")[0]
            files_by_path[prefix].append(file)
        retained_paths = [
            candidate
            for path, files in files_by_path.items()
            for candidate in (files if any(map(is_affected.get, files)) else [path])
            if not is_affected.get(candidate)
        ]
        return retained_paths, sorted(filter(is_affected.get, is_affected))
