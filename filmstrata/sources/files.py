"""File listing, Parquet and JSON metadata helpers for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

# Characters that Spark percent-encodes in partition directory names.
_PARTITION_ESCAPE_CHARS = frozenset("\"#%'*/:=?\\\x7f{[]^") | {
    chr(code) for code in range(1, 32)
}


def partition_folder(column: str, value: object) -> str:
    """Return the partition directory name that ``partitionBy(column)`` uses for ``value``."""
    escaped = "".join(
        f"%{ord(char):02X}" if char in _PARTITION_ESCAPE_CHARS else char
        for char in str(value)
    )
    return f"{column}={escaped or '__HIVE_DEFAULT_PARTITION__'}"


def create_empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return (
        spark.range(1)
        .select(lit(None).cast(StructType.fromDDL(schema)).alias("row"))
        .select("row.*")
        .limit(0)
    )


def read_parquet(spark: SparkSession, schema: str, *paths: str) -> DataFrame:
    """Read Parquet directories with an explicit schema. Return an empty DataFrame if no paths are given."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_empty_table(spark, schema)
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame as Parquet to a new directory and read it back."""
    df.write.partitionBy(*partition_by).parquet(path)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*df.columns) if partition_by else stored_df


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem operations used by the lake and the table store."""

    def __init__(self, spark: SparkSession) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def _resolve(self, location: str) -> tuple[Any, Any]:
        path = self._path(location)
        return path.getFileSystem(self._configuration), path

    def absolute(self, location: str) -> str:
        fs, path = self._resolve(location)
        return fs.makeQualified(path).toString()

    def exists(self, location: str) -> bool:
        fs, path = self._resolve(location)
        return fs.exists(path)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        fs, path = self._resolve(pattern)
        return sorted(
            status.getPath().toString() for status in fs.globStatus(path) or []
        )

    def size(self, location: str) -> int:
        """Return the size in bytes of a file, or of a directory including its subdirectories."""
        fs, path = self._resolve(location)
        return fs.getContentSummary(path).getLength()

    def make_folder(self, location: str) -> None:
        fs, path = self._resolve(location)
        fs.mkdirs(path)

    def rename(self, source: str, target: str) -> None:
        """Move a file or directory. Raise FileExistsError if the target already exists."""
        fs, path = self._resolve(target)
        if fs.exists(path):
            raise FileExistsError(target)
        fs.mkdirs(path.getParent())
        if not fs.rename(self._path(source), path):
            raise OSError(f"could not move {source} to {target}")

    def read_json(self, location: str) -> dict[str, Any]:
        fs, path = self._resolve(location)
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, location: str, document: dict[str, Any]) -> None:
        """Create a JSON file atomically. An existing file is never overwritten."""
        text = json.dumps(
            document,
            indent=2,
            sort_keys=True,
            ensure_ascii=False,
            default=lambda dt: dt.isoformat(),
        )
        temp_location = f"{location.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        fs, path = self._resolve(temp_location)
        stream = fs.create(path, False)
        try:
            stream.write(f"{text}\n".encode())
        finally:
            stream.close()
        try:
            self.rename(temp_location, location)
        except OSError:
            self.remove(temp_location)
            raise

    def withdraw_json(self, location: str) -> None:
        """Soft-delete a JSON file, if it exists, by renaming it to a hidden name that readers ignore."""
        parent_dir, _, name = location.rpartition("/")
        if self.exists(location):
            self.rename(location, f"{parent_dir}/.{name}.replaced-{uuid.uuid4().hex}")

    def put_json(self, location: str, document: dict[str, Any]) -> None:
        """Create or replace a JSON file."""
        self.withdraw_json(location)
        self.create_json(location, document)

    @contextmanager
    def staged_for(self, root: str, subdirs: Sequence[str]) -> Iterator[str]:
        """Yield a staging directory to write to, and move its ``subdirs`` into ``root`` on success.

        Existing data in each of ``subdirs`` is archived under ``_replaced``, even if no replacement was staged.
        """
        staging_id = uuid.uuid4().hex
        staging_dir = f"{root}/_staging-{staging_id}"
        try:
            yield staging_dir
            for subdir in subdirs:
                if self.exists(f"{root}/{subdir}"):
                    self.rename(
                        f"{root}/{subdir}", f"{root}/_replaced/{staging_id}/{subdir}"
                    )
                if self.exists(f"{staging_dir}/{subdir}"):
                    self.rename(f"{staging_dir}/{subdir}", f"{root}/{subdir}")
        finally:
            self.remove(staging_dir)

    def remove(self, location: str) -> None:
        """Recursively delete a path. Use only for temporary files or staging directories the caller just created."""
        fs, path = self._resolve(location)
        fs.delete(path, True)

    def remove_on_exit(self, location: str) -> None:
        """Mark a path for deletion at application exit. Use only for scratch directories the caller just created."""
        fs, path = self._resolve(location)
        fs.deleteOnExit(path)
