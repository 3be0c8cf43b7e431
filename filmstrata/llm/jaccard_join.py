"""A Jaccard self-join on word n-grams, as a blocked sparse product of the incidence matrix with its transpose.

Rows that share rare columns are assigned to the same row block. A tile, the product of two row blocks,
is computed only if the blocks share a prefix column and their row sizes are close enough for a link.
Overlap counts are never shuffled: for each row, a tile emits only the link count and one edge of a
spanning forest. Nothing is sampled or capped, so every link is found.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from filmstrata.llm.corpus import (
    other_columns,
    row_key,
    stored_result,
    text_or_empty,
    flatten_struct,
)
from filmstrata.llm.incidence import build_incidence_matrix
from filmstrata.operators.components import connected_components
from filmstrata.operators.joins import lookup_join
from filmstrata.session import materialize

_ENTRIES_PER_BLOCK = 1 << 19
_COLUMNS_PER_STEP = 2048
# A band with at most this many blocks has too few tiles to justify a probe pass.
_SMALL_BAND_BLOCKS = 4
_OUTPUT_COLUMNS = ("n_shingles", "component_id", "n_links", "kept")


@stored_result
def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_rows: int = 1024,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Words are compared after ASCII lowercasing, and shingles by a 52-bit hash. Returns every row with
    its ``text`` replaced by ``n_shingles``, ``n_links`` (the number of other rows linked to it),
    ``component_id`` (the smallest ``doc_id`` in its connected component) and ``kept`` (true for one
    row per component, which has that id). Input columns with those names are overwritten.

    A text of fewer than ``width`` words is one shingle. Null, empty and blank texts have no shingles
    or links. Long texts are not truncated. Duplicate rows are linked like any other copies. Null ids
    sort last, and empty input gives an empty result.

    Rows with the same size and shared shingles are collapsed into one node, so duplicates and pages
    from one template cost a single row. A group of n otherwise distinct near-duplicates takes
    (n / ``block_rows``) squared tiles of bounded size, since all its links are counted. With
    ``count_links=False`` it takes n / ``block_rows`` tiles; ``n_links`` is then null, and all other
    results are unchanged.
    """
    bound = Fraction(threshold).limit_denominator(1_000_000)
    if width < 1 or not 0 < bound <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    payload = struct(
        row_key().alias("key"),
        struct(*other_columns(docs, "text", *_OUTPUT_COLUMNS)).alias("row"),
    )
    texts = docs.select(
        text_or_empty().cast("binary").alias("text"), payload.alias("payload")
    )
    matrix_rows = materialize(build_incidence_matrix(texts, width, bound), "incidence")
    matrix_rows = matrix_rows.withColumn("rank", struct("payload.key", "row_no"))

    candidates = matrix_rows.filter("signature is not null")
    first_value_aggs = [
        first(name).alias(name) for name in ("size", "columns", "prefix")
    ]
    nodes = candidates.groupBy("signature").agg(
        F.min("rank").alias("first"), count("*").alias("weight"), *first_value_aggs
    )
    nodes = materialize(nodes.withColumn("node", col("first.row_no")), "nodes")

    members = candidates.select("payload", "size", "row_no", "signature")
    labeled_docs = lookup_join(
        members,
        _linked_nodes(nodes, bound, block_rows, count_links),
        ["signature"],
        "left",
    )
    labeled_docs = labeled_docs.unionByName(
        matrix_rows.filter("signature is null").select(*members.columns),
        allowMissingColumns=True,
    )
    return flatten_struct(
        labeled_docs,
        "payload.row",
        col("size").alias("n_shingles"),
        coalesce("leader.key.doc_id", "payload.key.doc_id").alias("component_id"),
        when(lit(count_links), coalesce("links", lit(0))).alias("n_links"),
        coalesce(col("leader.row_no") == col("row_no"), lit(True)).alias("kept"),
    )


def _meets_jaccard_threshold(
    overlap: Column | np.ndarray, size_sum: Column | np.ndarray, bound: Fraction
) -> Column | np.ndarray:
    return overlap * bound.denominator >= (size_sum - overlap) * bound.numerator


@stored_result
def _linked_nodes(
    nodes: DataFrame, bound: Fraction, block_rows: int, count_links: bool
) -> DataFrame:
    """Return the number of ``links`` found and the component ``leader`` for each ``signature`` with linked rows."""
    blocked_nodes = _assign_blocks(_assign_bands(nodes), block_rows)
    if (
        count_links
        or blocked_nodes.filter(col("blocks") > _SMALL_BAND_BLOCKS).isEmpty()
    ):
        edges = _links(nodes, _block_pairs(blocked_nodes, bound), bound)
    else:
        edges = _spanning_links(nodes, blocked_nodes, bound, block_rows)
    external_links = edges.groupBy("node").agg(F.sum("links").alias("outward"))
    components = connected_components(edges.select("node", "root"))

    shared_count = (octet_length("columns") / 8).cast("bigint")
    internal_links = when(
        _meets_jaccard_threshold(shared_count, 2 * col("size"), bound),
        col("weight") - 1,
    ).otherwise(0)
    linked_nodes = (
        nodes.select("signature", "node", "first", internal_links.alias("inward"))
        .join(external_links.join(components, "node"), "node", "left")
        .withColumn("links", col("inward") + coalesce("outward", lit(0)))
        .filter("links > 0")
        .select(
            "signature",
            "first",
            "links",
            coalesce("component", "node").alias("component"),
        )
    )
    linked_nodes = materialize(linked_nodes, "linked")
    leaders = materialize(
        linked_nodes.groupBy("component").agg(F.min("first").alias("leader")), "leaders"
    )
    return lookup_join(linked_nodes, leaders, ["component"]).select(
        "signature", "links", "leader"
    )


def _spanning_links(
    nodes: DataFrame, blocked_nodes: DataFrame, bound: Fraction, block_rows: int
) -> DataFrame:
    """Compute `_links`, skipping pairs of rows already known to be connected.

    A probe pass multiplies the blocks of each large band by its first block only. Any resulting
    component larger than one block moves to a band with a negative id, which needs no self-join.
    """
    last_partner_block = when(col("block") == 0, col("blocks") - 1).otherwise(0)
    probe_nodes = blocked_nodes.filter(col("blocks") > _SMALL_BAND_BLOCKS).withColumn(
        "other_band", col("band")
    )
    probe_edges = _links(
        nodes,
        probe_nodes.withColumn(
            "other_block", explode(sequence(lit(0), last_partner_block))
        ),
        bound,
    )

    members = materialize(
        connected_components(probe_edges.select("node", "root")), "members"
    )
    large_components = (
        members.groupBy("component")
        .count()
        .filter(col("count") > block_rows)
        .select("component")
    )
    connected_nodes = lookup_join(members, large_components, ["component"], "left_semi")
    band = coalesce(-1 - col("component"), "band").alias("band")
    reassigned_nodes = materialize(
        blocked_nodes.join(connected_nodes, "node", "left").select(
            "node", "size", "prefix", band
        ),
        "bands",
    )
    return probe_edges.union(
        _links(
            nodes,
            _block_pairs(_assign_blocks(reassigned_nodes, block_rows), bound),
            bound,
        )
    )


def _assign_bands(nodes: DataFrame) -> DataFrame:
    """Return each node that shares a ``prefix`` column, with the smallest node id in those columns as its ``band``."""
    prefixes = nodes.select("node", "size", explode("prefix").alias("column"))
    column_stats = prefixes.groupBy("column").agg(
        F.min("node").alias("smallest"), count("*").alias("rows")
    )
    column_stats = materialize(column_stats.filter("rows > 1").drop("rows"), "meetings")
    matches_by_node = lookup_join(prefixes, column_stats, ["column"]).groupBy(
        "node", "size"
    )
    return materialize(
        matches_by_node.agg(
            F.min("smallest").alias("band"), collect_list("column").alias("prefix")
        ),
        "bands",
    )


def _assign_blocks(banded_nodes: DataFrame, block_rows: int) -> DataFrame:
    """Hash each row to a ``block``. Each band gets enough ``blocks`` to bound the rows and entries per block."""
    num_blocks = ceil(
        greatest(count("*") / block_rows, F.sum("size") / _ENTRIES_PER_BLOCK)
    )
    band_sizes = materialize(
        banded_nodes.groupBy("band").agg(least(num_blocks, count("*")).alias("blocks")),
        "band-sizes",
    )
    nodes_with_band_sizes = materialize(
        lookup_join(banded_nodes, band_sizes, ["band"]), "banded"
    )
    return nodes_with_band_sizes.withColumn("block", pmod(xxhash64("node"), "blocks"))


def _block_pairs(blocked_nodes: DataFrame, bound: Fraction) -> DataFrame:
    """Replicate each row for every ``other_block`` of each ``other_band`` that its own band may link to."""
    entries = blocked_nodes.select(
        "node", "size", "band", "blocks", explode("prefix").alias("column")
    )
    size_ranges = entries.groupBy("column", "band", "blocks").agg(
        F.min("size").alias("least"), F.max("size").alias("most")
    )
    size_ranges = materialize(size_ranges, "reach")

    other_ranges = size_ranges.toDF(
        "column", "other_band", "other_blocks", "other_least", "other_most"
    )
    sizes_compatible = (
        col("most") * bound.denominator >= col("other_least") * bound.numerator
    ) & (col("other_most") * bound.denominator >= col("least") * bound.numerator)
    needs_comparison = (col("band") >= 0) | (col("band") != col("other_band"))
    band_pairs = lookup_join(size_ranges, other_ranges, ["column"]).filter(
        sizes_compatible & needs_comparison
    )
    band_pairs = materialize(
        band_pairs.select("band", "other_band", "other_blocks").distinct(), "partners"
    )
    paired_nodes = lookup_join(
        blocked_nodes.select("node", "band", "block"), band_pairs, ["band"]
    )
    return paired_nodes.withColumn(
        "other_block", explode(sequence(lit(0), col("other_blocks") - 1))
    )


def _links(nodes: DataFrame, block_pairs: DataFrame, bound: Fraction) -> DataFrame:
    """Flag matrix rows as ``is_left``, ``is_right`` or both, group them by tile, and apply `_multiply_tile`."""
    own_block = array("band", "block")
    other_block = array("other_band", "other_block")
    tile_assignments = block_pairs.select(
        "node",
        concat(least(own_block, other_block), greatest(own_block, other_block)).alias(
            "tile"
        ),
        (own_block <= other_block).alias("is_left"),
        (own_block >= other_block).alias("is_right"),
    )
    tiles = tile_assignments.join(
        nodes.select("node", "size", "weight", "columns").hint("merge"), "node"
    ).groupBy("tile")
    edges = tiles.applyInArrow(
        lambda tile: _multiply_tile(tile, bound),
        "node bigint, root bigint, links bigint",
    )
    return materialize(edges, "links")


def _multiply_tile(tile: pa.Table, bound: Fraction) -> pa.Table:
    """Return each linked ``node`` with its linked document count (``links``) and component ``root`` within the tile."""
    nodes, sizes, weights = (
        tile[name].to_numpy() for name in ("node", "size", "weight")
    )
    left, right = (
        np.flatnonzero(tile[name].to_numpy()) for name in ("is_left", "is_right")
    )
    overlaps = _count_overlaps(
        [np.frombuffer(cell.as_buffer(), np.int64) for cell in tile["columns"]],
        left,
        right,
    )

    adjacency = np.zeros((len(nodes), len(nodes)), bool)
    adjacency[np.ix_(left, right)] = _meets_jaccard_threshold(
        overlaps, np.add.outer(sizes[left], sizes[right]), bound
    )
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)

    link_counts = np.einsum("ij,j->i", adjacency, weights)
    return pa.table(
        {
            "node": nodes,
            "root": _find_component_roots(nodes, adjacency),
            "links": link_counts,
        }
    ).filter(link_counts > 0)


def _count_overlaps(
    rows: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the columns each left row shares with each right row, summing over dense chunks of the shared columns."""
    columns = np.concatenate(rows)
    order = np.argsort(columns, kind="stable")
    row_indices = np.repeat(np.arange(len(rows)), [len(row) for row in rows])[order]
    is_duplicate = np.diff(columns[order]) == 0
    equals_previous = np.append(False, is_duplicate)
    equals_next = np.append(is_duplicate, False)
    is_shared = equals_previous | equals_next
    row_indices = row_indices[is_shared]
    column_indices = np.cumsum(~equals_previous[is_shared]) - 1

    overlaps = np.zeros((len(left), len(right)), np.int64)
    chunk_starts = np.flatnonzero(
        np.diff(column_indices // _COLUMNS_PER_STEP, prepend=-1)
    )
    for start, end in pairwise([*chunk_starts, len(column_indices)]):
        chunk = np.zeros(
            (len(rows), column_indices[end - 1] - column_indices[start] + 1), np.float32
        )
        chunk[
            row_indices[start:end], column_indices[start:end] - column_indices[start]
        ] = 1
        overlaps += (chunk[left] @ chunk[right].T).astype(np.int64)
    return overlaps


def _find_component_roots(nodes: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    roots = nodes.copy()
    is_unvisited = adjacency.any(axis=1)
    for start in np.argsort(nodes):
        frontier = [start] if is_unvisited[start] else []
        while len(frontier):
            roots[frontier], is_unvisited[frontier] = nodes[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & is_unvisited)
    return roots
