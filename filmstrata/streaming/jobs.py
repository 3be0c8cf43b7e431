"""Base classes for streaming jobs with checkpoint recovery and exactly-once batch processing.

None of the jobs uses a watermark. Ratings can arrive months late and must still be counted, so each
job's state is either inherently small or persisted in tables, where it can grow without limit.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from filmstrata.session import scratch_scope, session_settings
from filmstrata.sources.files import read_parquet
from filmstrata.sources.store import Commit, TableStore

_LAST_BATCH_KEY = "last_batch"

# Layers of an append-only table that reach this size do not benefit from further compaction.
_COMPACTED_LAYER_BYTES = 1 << 30


def read_inbox(
    spark: SparkSession, input_dir: str, schema: str, max_batch_bytes: int = 64 << 30
) -> DataFrame:
    """Stream Parquet files recursively from ``input_dir`` in size-limited micro-batches."""
    options = {
        "recursiveFileLookup": "true",
        "maxBytesPerTrigger": str(max_batch_bytes),
        "maxFileAge": "36500d",
    }
    return spark.readStream.schema(schema).options(**options).parquet(input_dir)


class StreamJob(ABC):
    """A streaming job that stores both its checkpoint and its output under ``job_dir``."""

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        self.spark = spark
        self.folder = job_dir
        self.settings: dict[str, object] = {}

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the stream writer with the job's transformation and sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint. Trigger every ``interval`` if set; otherwise process available input and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.writer(*streams)
            .trigger(**trigger)
            .option("checkpointLocation", f"{self.folder}/_checkpoint")
        )
        with session_settings(self.spark, self.settings):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all input that has arrived since the last run, then stop."""
        self.start(*streams).awaitTermination()


class TableJob(StreamJob):
    """A streaming job that maintains tables in a `TableStore`.

    Each batch ID is committed atomically with the batch's changes to all tables. Writes are therefore
    idempotent: a batch that Spark replays after a restart is skipped if it was already committed.
    """

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        self.store = TableStore(spark, job_dir)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Return the stream whose micro-batches are passed to `apply`."""
        (stream,) = streams
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, base: Commit) -> dict[str, list[str]]:
        """Stage a batch's changes on top of ``base`` and return the updated data paths per table."""

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        return (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply_once)
        )

    def apply_once(self, batch: DataFrame, batch_id: int) -> None:
        base = self.store.head()
        if batch_id > base.marks.get(_LAST_BATCH_KEY, -1):
            with scratch_scope(self.spark):
                self.store.publish(
                    base, self.apply(batch, base), {_LAST_BATCH_KEY: batch_id}
                )
        else:
            # Spark only commits its state store for this batch if the batch is evaluated.
            batch.write.format("noop").mode("append").save()


@dataclass(frozen=True)
class LayeredTable:
    """A merge-on-read table. Each batch appends a layer, so write cost scales with batch size, not table size.

    ``merge`` combines rows from any set of layers. It must be associative and commutative, which
    also makes a job's result independent of batch boundaries and late arrivals. If it is omitted,
    the table is append-only.
    """

    store: TableStore
    name: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    max_layers: int = 8

    def read(self, commit: Commit | None = None) -> DataFrame:
        return self._merged((commit or self.store.head()).tables.get(self.name, []))

    def read_layers(self, layers: list[str]) -> DataFrame:
        """Read the given layers without merging them."""
        return read_parquet(self.store.spark, self.schema, *layers)

    def add(self, base: Commit, df: DataFrame) -> dict[str, list[str]]:
        """Stage ``df`` as a new layer. Its rows must already be merged; see `add_layers`."""
        return self.add_layers(base, self.store.stage(self.name, df))

    def add_layers(self, base: Commit, *new_layers: str) -> dict[str, list[str]]:
        """Append layers and return the table's entry for the next commit.

        Above ``max_layers``, layers are compacted from newest to oldest, stopping at the first that is more
        than twice the size accumulated so far. Each row is therefore rewritten O(log n) times.
        """
        layers = [*base.tables.get(self.name, []), *new_layers]
        if len(layers) <= self.max_layers:
            return {self.name: layers}
        to_compact = [layers.pop()]
        total_bytes = self.store.files.size(to_compact[0])
        while layers:
            layer_bytes = self.store.files.size(layers[-1])
            if layer_bytes > 2 * total_bytes or (
                self.merge is None and layer_bytes >= _COMPACTED_LAYER_BYTES
            ):
                break
            to_compact.append(layers.pop())
            total_bytes += layer_bytes
        compacted = (
            to_compact
            if len(to_compact) == 1
            else [self.store.stage(self.name, self._merged(to_compact))]
        )
        return {self.name: [*layers, *compacted]}

    def _merged(self, layers: list[str]) -> DataFrame:
        df = self.read_layers(layers)
        return self.merge(df) if self.merge and len(layers) > 1 else df
