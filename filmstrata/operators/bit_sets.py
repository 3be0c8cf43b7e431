"""Exact nearest-neighbour search over items' user bitsets, using blockwise Jaccard similarity."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
)

from filmstrata.functions.lists import array_literal
from filmstrata.operators.frames import top_per_key
from filmstrata.operators.joins import lookup_join
from filmstrata.operators.ordering import add_global_index
from filmstrata.session import materialize, register_pickle_by_value

BLOCK_ROWS = 16_384
_QUERIES_PER_BLOCK = 1024
_QUERIES_PER_STEP = 64


def nearest_neighbours_by_bitset(
    items: DataFrame, k: int, min_shared: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return all top-``k`` neighbour candidates for each ``item``, counting only shared users in ``mask``.

    ``mask`` is an array of 64-bit words, ``size`` is the item's total user count, and ``floor`` is the
    similarity threshold below which its neighbours may be omitted. Returns ``item``, ``other``, ``shared``
    and the sum of their ``sizes``. Three lossless pruning steps reduce the number of comparisons:

    * Among items with the same mask, the smallest are always the most similar, so only ``k`` + 1 are candidates.
    * Items with the same mask and size have the same neighbours, so they share a single query.
    * A query skips blocks whose sizes could not reach its threshold even if all of its bits matched.
    """
    bit_count = aggregate("mask", lit(0), lambda acc, word: acc + F.bit_count(word))
    eligible_items = materialize(
        items.withColumn("bits", bit_count).filter(col("bits") >= min_shared),
        "marked-items",
    )
    candidates = top_per_key(
        eligible_items.select("item", "size", "mask"), ["mask"], ["size", "item"], k + 1
    )
    candidate_blocks = _group_into_blocks(
        add_global_index(candidates, ["size", "item"]).rows,
        "item",
        block_rows,
        F.min("size"),
    )
    candidate_blocks = materialize(
        candidate_blocks.toDF("block", "others", "smallest"), "stand-ins"
    )
    block_min_sizes = array_literal(
        sorted(size for (size,) in candidate_blocks.select("smallest").collect()),
        "bigint",
    )

    max_candidate_size = (
        try_divide("bits", F.min("floor")) + col("bits") - col("size") + 1
    )
    queries = eligible_items.filter(col("bits") / col("size") >= col("floor")).groupBy(
        "mask", "size", "bits"
    )
    queries = add_global_index(
        queries.agg(max_candidate_size.alias("reach")), ["reach", "size", "mask"]
    ).rows
    query_blocks = _group_into_blocks(
        queries,
        "position",
        _QUERIES_PER_BLOCK,
        F.max(coalesce("reach", lit(float("inf")))),
    )
    sizes_within_bound = F.filter(block_min_sizes, lambda size: size <= col("bound"))
    query_blocks = query_blocks.select(
        col("rows").alias("seekers"),
        posexplode(sizes_within_bound).alias("block", "size"),
    )

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_block, candidate_block in zip(batch["seekers"], batch["others"]):
                yield from _find_nearest_neighbours(
                    query_block.values, candidate_block.values, k + 1, min_shared
                )

    register_pickle_by_value(__name__)
    block_pairs = lookup_join(
        materialize(query_blocks, "seekers"), candidate_blocks, ["block"]
    ).select("seekers", "others")
    matches = block_pairs.mapInArrow(
        compare_blocks, "position bigint, other bigint, shared bigint, sizes bigint"
    )
    similarity = col("shared") / (col("sizes") - col("shared"))
    top_matches = top_per_key(
        matches, ["position"], [similarity.desc(), "other"], k + 1
    )
    query_results = materialize(
        top_matches.join(queries.select("position", "mask", "size"), "position"),
        "nearest",
    )
    neighbours = lookup_join(eligible_items, query_results, ["mask", "size"]).filter(
        "item != other"
    )
    return neighbours.select("item", "other", "shared", "sizes")


def _group_into_blocks(
    indexed_df: DataFrame, id_column: str, block_rows: int, bound: Column
) -> DataFrame:
    rows = sort_array(
        collect_list(
            struct(col(id_column).cast("bigint").alias("name"), "size", "mask")
        )
    )
    return indexed_df.groupBy(expr(f"int(position div {block_rows})")).agg(
        rows.alias("rows"), bound.alias("bound")
    )


def _find_nearest_neighbours(
    queries: pa.StructArray, candidates: pa.StructArray, k: int, min_shared: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ``k`` nearest candidates per query. ``candidates`` must be sorted by ID, which breaks ties."""

    def unpack_block(
        block: pa.StructArray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, sizes, masks = block.flatten()
        return (
            ids.to_numpy(),
            sizes.to_numpy(),
            masks.flatten().to_numpy().view(np.uint64).reshape(len(block), -1).T,
        )

    candidate_ids, candidate_sizes, candidate_words = unpack_block(candidates)
    for start in range(0, len(queries), _QUERIES_PER_STEP):
        query_ids, query_sizes, query_words = unpack_block(
            queries.slice(start, _QUERIES_PER_STEP)
        )
        overlap = np.zeros((len(query_ids), len(candidates)), np.int64)
        for query_word, candidate_word in zip(query_words, candidate_words):
            overlap += np.bitwise_count(query_word[:, None] & candidate_word)
        size_sums = query_sizes[:, None] + candidate_sizes
        similarity = np.where(
            overlap >= min_shared, overlap / (size_sums - overlap), -1
        )
        kth_similarity = np.partition(similarity, -min(k, len(candidates)), axis=1)[
            :, [-min(k, len(candidates))]
        ]
        ties = similarity == kth_similarity
        rows, columns = np.nonzero(
            (similarity >= 0)
            & ((similarity > kth_similarity) | (ties & (ties.cumsum(axis=1) <= k)))
        )
        result_arrays = [
            query_ids[rows],
            candidate_ids[columns],
            overlap[rows, columns],
            size_sums[rows, columns],
        ]
        yield pa.record_batch(result_arrays, ["position", "other", "shared", "sizes"])
