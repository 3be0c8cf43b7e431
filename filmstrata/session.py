"""SparkSession setup and session utilities shared by all jobs."""

from __future__ import annotations

import math
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filmstrata.sources.files import HadoopFileSystem, write_table

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance tuning only: job results do not depend on these settings.
STARTUP_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
DEFAULT_SQL_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    "spark.sql.session.timeZone": "UTC",
}

# Target in-memory data size per sort or aggregation task. File and shuffle sizes may be many times smaller.
TASK_BYTES = 128 << 20

_MAX_CONCURRENT_WRITERS = 64

_scratch_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` and the cluster configuration override `DEFAULT_SQL_SETTINGS`."""
    builder = SparkSession.builder.appName("filmstrata").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for name, value in DEFAULT_SQL_SETTINGS.items():
        if not spark_conf.contains(name) and name not in (settings or {}):
            spark.conf.set(name, value)
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_with_bounded_tasks(
    spark: SparkSession,
    job: Callable[[], DataFrame],
    in_memory_bytes: int,
    bytes_per_task: int = TASK_BYTES,
) -> DataFrame:
    """Run a ``job`` that sorts or aggregates ``in_memory_bytes`` of data in tasks of about ``bytes_per_task``.

    Spark sizes tasks by compressed input, regardless of the uncompressed size. This derives the partition
    count from the in-memory size instead, for shuffles and, as far as row groups allow, for scans.
    """
    num_tasks = math.ceil(in_memory_bytes / bytes_per_task)
    if num_tasks <= 1:
        return job()
    num_tasks = max(num_tasks, spark.sparkContext.defaultParallelism)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.minPartitionNum": num_tasks,
        "spark.sql.shuffle.partitions": num_tasks,
    }
    with session_settings(spark, settings):
        return materialize(job(), "result")


def with_settings(rows: DataFrame, settings: Mapping[str, object]) -> DataFrame:
    """Return ``rows`` in a cloned session, so ``settings`` apply only to the result and DataFrames derived from it."""
    spark = rows.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    rows.createTempView(view_name)
    try:
        cloned_session = SparkSession(
            spark.sparkContext, spark._jsparkSession.cloneSession()
        )
        for name, value in settings.items():
            cloned_session.conf.set(name, str(value))
        return cloned_session.table(view_name)
    finally:
        # The public dropTempView would also uncache ``rows``.
        spark._jsparkSession.sessionState().catalog().dropTempView(view_name)


def partitioned_writer(rows: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    """Return a partitioned writer whose tasks keep one file open per output partition to avoid a sort.

    A task falls back to sorting its remaining rows only once it reaches `_MAX_CONCURRENT_WRITERS` partitions.
    """
    if partition_by:
        rows = with_settings(
            rows, {"spark.sql.maxConcurrentOutputFileWriters": _MAX_CONCURRENT_WRITERS}
        )
    return rows.write.partitionBy(*partition_by)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if it allows no broadcast."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and does not trigger a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Name a new folder inside the shared folder that ``spark.checkpoint.dir`` points to.

    Only a session on a single machine may do without the setting; it gets a temporary folder.
    """
    spark_context = spark.sparkContext
    root = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="filmstrata-"))
        root = spark_context.getCheckpointDir()
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back.

    The result has no lineage, survives executor loss, and has accurate size statistics for join planning.
    The table is deleted when the enclosing `scratch_scope` exits, or at application exit if there is none.
    """
    scratch_path = new_scratch_path(rows.sparkSession, label)
    materialized_df = write_table(rows, scratch_path)
    if (scope_paths := _scratch_scope.get()) is None:
        HadoopFileSystem(rows.sparkSession).remove_on_exit(scratch_path)
    else:
        scope_paths.append(scratch_path)
    return materialized_df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch tables materialized within the context and delete them on exit."""
    scratch_paths: list[str] = []
    reset_token = _scratch_scope.set(scratch_paths)
    try:
        yield
    finally:
        _scratch_scope.reset(reset_token)
        for path in scratch_paths:
            HadoopFileSystem(spark).remove(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context and unpersist on exit. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def create_metadata_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of job metadata, such as runs or load results, without requiring a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Sequence[Item],
    max_workers: int | None = None,
) -> list[Result]:
    """Run ``job`` for each item in a thread pool, so that small tables do not leave the cluster underutilized."""
    with ThreadPoolExecutor(max_workers or max(len(items), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so it need not be installed on the executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
