"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
exceeds that of the input, and long chains shrink by about half per iteration. Neighbours are aggregated
to their minimum and joined back rather than collected, so high-degree nodes are not a bottleneck.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from filmstrata.operators.joins import lookup_join
from filmstrata.session import materialize


def connected_components(node_pairs: DataFrame) -> DataFrame:
    """Label each ``node`` in an edge list with its ``component``, identified by the component's smallest node."""
    src, dst = node_pairs.columns
    edges = _materialize_edges(
        node_pairs.select(
            greatest(src, dst).alias("high"), least(src, dst).alias("low")
        )
    )
    while not _is_star_forest(edges):
        edges = _materialize_edges(_small_star(_materialize_edges(_large_star(edges))))
    roots = edges.select("low").distinct().select("low", "low")
    return edges.union(roots).toDF("node", "component")


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter("high != low").distinct(), "edges")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("high", "low")).alias("side", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.min("side").alias("side"), count("*").alias("degree")
    )
    return nodes.filter("side = 0 and degree > 1").isEmpty()


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(
        edges, _smallest_neighbours(edges).toDF("low", "smallest"), ["low"], "left"
    )
    return joined.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup_join(edges, _smallest_neighbours(edges), ["high"])
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("smallest").alias("low"))
