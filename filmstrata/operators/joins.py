"""Joins between a large, skewed table and a lookup table of any size."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from filmstrata.session import (
    broadcast_threshold,
    cached,
    estimate_size_bytes,
    materialize,
    shuffle_partitions,
    create_metadata_df,
)

# Hot keys are detected from a sample of the join keys. Sampling only affects partitioning; all rows are joined.
_SAMPLE_BYTES_PER_SALT = 4096
_MIN_SAMPLE_FRACTION = 1e-4

# Fixed memory overhead per value in a row, and per row in a hash table.
_SLOT_BYTES = 8
_ROW_BYTES = 16

_SHUFFLE_OPERATOR = re.compile(r"\b(?:Aggregate|Join|Window) ")
_UNHASHABLE_TYPE = re.compile(r"\b(?:map<|variant\b)")


def estimate_memory_bytes(rows: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame when loaded into a hash table."""
    row_bytes = _ROW_BYTES + _estimate_value_bytes(struct("*"), rows.schema)
    return rows.agg(F.sum(row_bytes)).collect()[0][0] or 0


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    payload_bytes = lit(0).cast("bigint")
    if isinstance(data_type, StructType):
        payload_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            payload_bytes,
        )
    elif isinstance(data_type, ArrayType):
        payload_bytes = aggregate(
            value,
            payload_bytes,
            lambda acc, item: acc + _estimate_value_bytes(item, data_type.elementType),
        )
    elif isinstance(data_type, StringType | BinaryType):
        payload_bytes = octet_length(value)
    elif isinstance(data_type, MapType | VariantType):
        payload_bytes = octet_length(value.cast("string")) * _SLOT_BYTES
    return coalesce(payload_bytes, lit(0)).cast("bigint") + _SLOT_BYTES


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``.

    File sizes can only rule a table out, as compression may hide any amount. One that they let pass is measured.
    """
    threshold = broadcast_threshold(rows.sparkSession)
    return (
        estimate_size_bytes(rows) <= threshold
        and estimate_memory_bytes(rows.coalesce(1)) <= threshold
    )


def _materialize_if_shuffled(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup if its plan requires a shuffle and `fits_broadcast` will scan it to measure its size."""
    needs_size_scan = estimate_size_bytes(lookup) <= broadcast_threshold(
        lookup.sparkSession
    )
    if needs_size_scan and _SHUFFLE_OPERATOR.search(
        lookup._jdf.queryExecution().optimizedPlan().toString()
    ):
        return materialize(lookup, "lookup")
    return lookup


class Salting:
    """Mitigates join skew by salting each hot key across tasks in proportion to its row count.

    A key is hot if it would fill more than half of an average shuffle partition. There can be at
    most two such keys per partition, which bounds both the list of hot keys and the number of
    lookup rows replicated for them.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        # The salt is offset from the key hash and is the first join key, so sorting rarely compares the other keys.
        self.keys = ["_salt", *keys]
        self._key_hash = F.hash(
            *[
                col(name).try_cast(rows.schema.toNullable()[name].dataType)
                for name in keys
            ]
        )
        num_buckets = 2 * shuffle_partitions(rows.sparkSession)

        hashes = rows.select(self._key_hash.alias("_key_hash"))
        sample_fraction = min(
            1.0,
            max(
                _MIN_SAMPLE_FRACTION,
                num_buckets
                * _SAMPLE_BYTES_PER_SALT
                / max(estimate_size_bytes(hashes), 1),
            ),
        )
        top_keys = (
            hashes.sample(sample_fraction, seed=0)
            .rollup("_key_hash")
            .count()
            .orderBy(desc("count"))
            .limit(num_buckets + 1)
        )
        counts = dict(top_keys.collect())
        total = counts.pop(None, 0)
        hot_keys = [
            (key, math.ceil(count * num_buckets / total))
            for key, count in counts.items()
            if count * num_buckets > total
        ]
        self._hot = create_metadata_df(
            rows.sparkSession, hot_keys, "_key_hash int, _salts int"
        )

    def _with_salt_count(self, df: DataFrame) -> DataFrame:
        hashed = df.withColumn("_key_hash", self._key_hash)
        return hashed.join(broadcast(self._hot), "_key_hash", "left").fillna(
            1, ["_salts"]
        )

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Assign each row one of its key's salts, deterministically across task retries."""
        hashable_columns = [
            name
            for name, data_type in rows.dtypes
            if not _UNHASHABLE_TYPE.search(data_type)
        ]
        salt_offset = pmod(xxhash64(*hashable_columns, spark_partition_id()), "_salts")
        return self._with_salt_count(rows).select(
            *rows.columns, (col("_key_hash") + salt_offset).alias("_salt")
        )

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row for every salt of its key."""
        base_salt = col("_key_hash").cast("bigint")
        salts = explode(sequence(base_salt, base_salt + col("_salts") - 1))
        return self._with_salt_count(lookup).select(
            *lookup.columns, salts.alias("_salt")
        )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join the potentially skewed ``rows`` with a ``lookup`` that has few rows per key.

    The lookup is broadcast if it is small enough. Otherwise a shuffle join is used with the hot keys
    salted, because adaptive query execution does not split them when the lookup is an aggregate.
    ``how`` is "inner", "left", "left_semi" or "left_anti".
    """
    lookup = _materialize_if_shuffled(lookup)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    salting = Salting(rows, keys)
    salted_lookup = salting.replicate(lookup)
    if estimate_size_bytes(lookup) <= broadcast_threshold(rows.sparkSession):
        # Force a sort-merge join; the planner relies on file sizes and would otherwise broadcast the lookup.
        salted_lookup = salted_lookup.hint("merge")
    return salting.scatter(rows).join(salted_lookup, salting.keys, how).drop("_salt")


@contextmanager
def repeated_lookups(
    rows: DataFrame, keys: Sequence[str], lookup_bytes: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable inner `lookup_join` for iterative jobs that join ``rows`` with many lookups of a known size.

    If the lookups are too large to broadcast, ``rows`` is salted, repartitioned, sorted and cached once,
    so that each join shuffles only its lookup.
    """
    spark = rows.sparkSession
    if lookup_bytes <= broadcast_threshold(spark):
        yield lambda lookup: rows.join(broadcast(lookup), list(keys))
        return
    salting = Salting(rows, keys)
    partitioned_df = salting.scatter(rows).repartition(
        shuffle_partitions(spark), *salting.keys
    )
    with cached(partitioned_df.sortWithinPartitions(*salting.keys)) as cached_df:
        yield lambda lookup: cached_df.join(
            salting.replicate(lookup), salting.keys
        ).drop("_salt")


def find_missing_keys(
    child_df: DataFrame, parent_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the non-null keys in ``child_df`` that are missing from ``parent_df``, with their ``child_rows`` count."""
    child_counts = (
        child_df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.count("*").alias("child_rows"))
    )
    # Avoid an anti join: Spark would push it below the aggregation and look up every row instead of every key.
    parent_keys = parent_df.select(*keys).distinct().withColumn("_known", lit(True))
    return (
        child_counts.join(parent_keys, list(keys), "left")
        .filter(isnull("_known"))
        .drop("_known")
    )


def flag_orphans(
    child_df: DataFrame, parent_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add an ``is_orphan`` column that is true for rows whose non-null key is missing from ``parent_df``.

    Even when the parent keys are too large to broadcast, the orphan keys usually fit. Joining on those
    instead avoids shuffling ``child_df``.
    """
    parent_keys = parent_df.select(*keys).distinct()
    if fits_broadcast(parent_df.select(*keys)):
        joined = child_df.join(
            broadcast(parent_keys.withColumn("is_orphan", lit(False))),
            list(keys),
            "left",
        )
        return joined.withColumn(
            "is_orphan", coalesce("is_orphan", reduce(and_, map(isnotnull, keys)))
        )
    orphan_keys = materialize(
        find_missing_keys(child_df, parent_keys, keys).select(
            *keys, lit(True).alias("is_orphan")
        ),
        "orphans",
    )
    return lookup_join(child_df, orphan_keys, keys, "left").fillna(False, ["is_orphan"])


def drop_orphans(
    child_df: DataFrame, parent_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows of ``child_df`` whose key is in ``parent_df`` (a semi join), without shuffling them if possible."""
    parent_keys = parent_df.select(*keys)
    if fits_broadcast(parent_keys):
        return child_df.join(broadcast(parent_keys), list(keys), "left_semi")
    return (
        flag_orphans(child_df.dropna(subset=list(keys)), parent_keys, keys)
        .filter("not is_orphan")
        .drop("is_orphan")
    )
