"""Forward link traversal by pointer jumping, in a number of iterations logarithmic in the path length."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    lag,
    last,
    lit,
    shiftright,
    struct,
    when,
)

from filmstrata.operators.joins import lookup_join
from filmstrata.session import materialize

# Limit each window partition to 2^22 consecutive node numbers, regardless of chain length.
_BLOCK_BITS = 22


def traverse_links(
    nodes: DataFrame,
    chain_keys: Sequence[str],
    start_node: int = 0,
    block_bits: int = _BLOCK_BITS,
) -> DataFrame:
    """Traverse each chain from ``start_node`` while the links point forward to an existing node.

    ``nodes`` has the ``chain_keys`` columns, a ``node`` number that is unique within its chain, a nullable
    ``link`` to the next node, and a ``weight``. Returns one row per chain that contains the start
    node, with ``last_node``, its ``last_link``, the path ``length`` and the total ``weight``.
    """
    paths = materialize(
        _build_consecutive_paths(nodes, chain_keys, start_node, block_bits),
        "link-paths",
    )
    is_start_node = col("node") == start_node
    while not _join_next_paths(
        paths.filter(is_start_node), paths, chain_keys, "left_semi"
    ).isEmpty():
        paths = materialize(_double_paths(paths, chain_keys), "link-paths")
    return paths.filter(is_start_node).drop("node")


def _build_consecutive_paths(
    nodes: DataFrame, chain_keys: Sequence[str], start_node: int, block_bits: int
) -> DataFrame:
    """Build the path from each possible entry node to the end of its segment.

    A segment is a sequence of nodes that each link to their immediate successor. Nearly all links are
    of this kind, so a single window pass leaves few paths to join.
    """
    descending_window = Window.partitionBy(*chain_keys, "_block").orderBy(desc("node"))
    running_window = descending_window.rowsBetween(Window.unboundedPreceding, 0)
    running_totals = nodes.withColumn(
        "_block", shiftright("node", block_bits)
    ).withColumns(
        {
            "_nodes": count("*").over(running_window),
            "_weight": F.sum("weight").over(running_window),
            "_goes_on": coalesce(
                col("link") == lag("node").over(descending_window), lit(False)
            ),
        }
    )
    end_candidate = struct(
        "node",
        "link",
        (col("_nodes") - 1).alias("nodes"),
        (col("_weight") - col("weight")).alias("weight"),
    )
    segment_end = col("_end")
    paths = running_totals.withColumn(
        "_end", last(when(~col("_goes_on"), end_candidate), True).over(running_window)
    ).select(
        *chain_keys,
        "node",
        segment_end["node"].alias("last_node"),
        segment_end["link"].alias("last_link"),
        (col("_nodes") - segment_end["nodes"]).alias("length"),
        (col("_weight") - segment_end["weight"]).alias("weight"),
    )
    entry_node_col = explode(array(col("last_link"), lit(start_node))).alias("node")
    entry_nodes = (
        paths.filter(col("node") == col("last_node"))
        .select(*chain_keys, entry_node_col)
        .distinct()
    )
    return paths.join(entry_nodes, [*chain_keys, "node"], "left_semi")


def _join_next_paths(
    paths: DataFrame, targets: DataFrame, chain_keys: Sequence[str], how: str
) -> DataFrame:
    forward_link = when(col("last_link") > col("last_node"), col("last_link"))
    next_path = struct("last_node", "last_link", "length", "weight").alias("_rest")
    path_lookup = targets.select(*chain_keys, col("node").alias("_next"), next_path)
    return lookup_join(
        paths.withColumn("_next", forward_link),
        path_lookup,
        [*chain_keys, "_next"],
        how,
    )


def _double_paths(paths: DataFrame, chain_keys: Sequence[str]) -> DataFrame:
    next_path = col("_rest")
    return _join_next_paths(paths, paths, chain_keys, "left").select(
        *chain_keys,
        "node",
        *[
            when(next_path.isNull(), col(name)).otherwise(next_path[name]).alias(name)
            for name in ("last_node", "last_link")
        ],
        *[
            (col(name) + coalesce(next_path[name], lit(0))).alias(name)
            for name in ("length", "weight")
        ],
    )
