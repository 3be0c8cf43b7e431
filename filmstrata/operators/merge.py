"""Key-based table comparison: batch upserts and change detection between snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count_if,
    explode,
    first,
    isnull,
    lag,
    lit,
    struct,
    when,
)

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
UNCHANGED = "unchanged"


def upsert(
    target: DataFrame,
    batch: DataFrame,
    key_cols: Sequence[str],
    carried: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``batch`` into ``target``, updating rows with a matching key and inserting the rest.

    A batch row overwrites all values, even with nulls. In addition to the table's columns, the result has
    ``change``, ``batch_copies`` (the number of batch rows with the key; on duplicates, the caller must
    reject the batch or accept any of their values) and, on updated rows, ``previous_<column>``. The
    ``carried`` columns come from the target only and pass through without being compared.
    """
    batch_cols = [name for name in target.columns if name not in carried]
    value_cols = [name for name in batch_cols if name not in key_cols]
    is_incoming = col("_incoming")
    combined = target.withColumn("_incoming", lit(False)).unionByName(
        batch.select(*batch_cols, lit(True).alias("_incoming")),
        allowMissingColumns=True,
    )
    aggregated = combined.groupBy(*key_cols).agg(
        count_if(is_incoming).alias("batch_copies"),
        bool_and(is_incoming).alias("_is_new"),
        *[F.max(name).alias(name) for name in carried],
        *[
            F.max(when(~is_incoming, col(name))).alias(f"_old_{name}")
            for name in value_cols
        ],
        *[
            F.max(when(is_incoming, col(name))).alias(f"_new_{name}")
            for name in value_cols
        ],
    )
    old = {name: col(f"_old_{name}") for name in value_cols}
    new = {
        name: when(col("batch_copies") > 0, col(f"_new_{name}")).otherwise(old[name])
        for name in value_cols
    }
    is_unchanged = struct(*old.values()).eqNullSafe(struct(*new.values()))
    change_type = (
        when(col("_is_new"), INSERTED).when(is_unchanged, UNCHANGED).otherwise(UPDATED)
    )
    return aggregated.withColumn("change", change_type).select(
        *[new[name].alias(name) if name in new else name for name in target.columns],
        *[
            when(col("change") == UPDATED, old[name]).alias(f"previous_{name}")
            for name in value_cols
        ],
        "batch_copies",
        "change",
    )


def diff_snapshots(
    df: DataFrame, key_cols: Sequence[str], state: Column, snapshot_count: int
) -> DataFrame:
    """Return the keys whose ``state`` changed between consecutive snapshots.

    ``df`` contains all snapshots, numbered from 0 in ``snapshot_no``. For duplicate keys within a
    snapshot, the maximum state is used. The result has the later ``snapshot_no``, the key columns,
    ``change``, ``old`` and ``new``. Each row is exploded into the comparisons with the previous and
    next snapshots, so deduplication and comparison share one shuffle and need no join.
    """
    source_no = col("_own")
    comparison_no = col("snapshot_no")
    exploded = (
        df.select(*key_cols, state.alias("_state"), col("snapshot_no").alias("_own"))
        .withColumn("snapshot_no", explode(array(source_no, source_no + 1)))
        .filter(comparison_no.between(1, snapshot_count - 1))
    )
    state_pairs = exploded.groupBy("snapshot_no", *key_cols).agg(
        F.max(when(source_no < comparison_no, col("_state"))).alias("old"),
        F.max(when(source_no == comparison_no, col("_state"))).alias("new"),
    )
    change_type = (
        when(isnull("old"), INSERTED).when(isnull("new"), DELETED).otherwise(UPDATED)
    )
    return state_pairs.filter(~col("old").eqNullSafe(col("new"))).withColumn(
        "change", change_type
    )


def find_unchanged_intervals(
    df: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive snapshots with equal values into ``first_no`` to ``last_no`` intervals.

    Keys in ``df`` must be unique per ``snapshot_no``, which bounds the window partition size.
    """
    snapshot_no = col("snapshot_no")
    state = struct(*value_cols)
    window = Window.partitionBy(*key_cols).orderBy(snapshot_no)
    is_unchanged = (lag(snapshot_no).over(window) == snapshot_no - 1) & lag(state).over(
        window
    ).eqNullSafe(state)
    with_starts = df.withColumn(
        "_start", when(is_unchanged, None).otherwise(snapshot_no)
    )
    return (
        with_starts.withColumn("first_no", F.max("_start").over(window))
        .groupBy(*key_cols, "first_no")
        .agg(
            *[first(name).alias(name) for name in value_cols],
            F.max(snapshot_no).alias("last_no"),
        )
    )
