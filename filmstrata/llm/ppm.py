"""Prediction by partial matching (PPM): a pretrained byte-level model with escape method C and symbol exclusion.

Each byte is predicted from the longest context seen in training. If it never followed that context,
the model codes an escape and backs off to the next shorter context, excluding the bytes already ruled
out. A context followed by n bytes, d of them distinct, has escape probability d / (n + d).
After an escape from the empty context, all remaining bytes are equally likely (Moffat, "Implementing
the PPM Data Compression Scheme", 1990).

An n-gram is a byte and its context, packed into one integer with the predicted byte in the lowest bits.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnotnull,
    lit,
    log10,
    map_from_entries,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from filmstrata.llm.batches import list_array, tokenize_lowercase, sizes_to_offsets
from filmstrata.llm.corpus import stored_result
from filmstrata.llm.text_models import TextModel, count_units
from filmstrata.operators.joins import lookup_join
from filmstrata.session import materialize

MAX_ORDER = 6
_ALPHABET_SIZE = 256
# Words are joined by spaces, so a line feed can safely mark both the start and the end of a text.
_TEXT_SEPARATOR = b"\n"


def train_ppm(docs: DataFrame, order: int = 4) -> TextModel:
    """Train a PPM model on ``text`` with contexts of up to ``order`` bytes. Its output column is ``score``.

    With `score_texts`, this is the log10 probability of the normalised text (A-Z lowercased, words joined
    by single spaces) and its end marker. Divide by -log10(2) to get the code length in bits.
    Null and empty texts contain only the end marker, and duplicate rows are counted each time. A model
    trained on an empty DataFrame gives all bytes equal probability.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    extract_ngrams = partial(_byte_ngrams, order=order)
    trie = _build_context_trie(docs, order)

    max_order_counts = trie.filter(col("depth") == order).select(
        "*", explode("followers").alias("symbol", "count")
    )
    known_ngrams = max_order_counts.select(
        (col("context") * _ALPHABET_SIZE + col("symbol")).alias("unit"),
        "count",
        log10(col("count") / (col("total") + size("followers"))).alias("score"),
    )

    def score_with_backoff(ngrams: DataFrame) -> DataFrame:
        """Look up n-gram scores. Only n-grams unseen in training need an escape, and hence a trie traversal."""
        joined = materialize(
            ngrams.join(known_ngrams.drop("count").hint("merge"), "unit", "left"),
            "grams",
        )
        unseen_ngrams = joined.filter("score is null").select("unit")
        return joined.filter("score is not null").unionByName(
            _score_ngrams(unseen_ngrams, trie, order)
        )

    return TextModel(extract_ngrams, known_ngrams, score_with_backoff)


def _byte_ngrams(texts: pa.Array, order: int) -> pa.ListArray:
    joined = pc.binary_join(tokenize_lowercase(texts), pa.scalar(b" "))
    sizes = pc.binary_length(joined).to_numpy() + 1
    stream = (
        _TEXT_SEPARATOR * order
        + (_TEXT_SEPARATOR * (order + 1)).join(joined.to_pylist())
        + _TEXT_SEPARATOR * (order + 8)
    )
    ends = sizes_to_offsets(sizes + order)[1:]
    windows = np.ndarray(ends[-1], ">u8", stream, strides=1) >> 8 * (7 - order)
    padding_indices = np.subtract.outer(ends, np.arange(1, order + 1)).ravel()
    return list_array(
        sizes_to_offsets(sizes), np.delete(windows, padding_indices).view(np.int64)
    )


def _explode_contexts(ngrams: DataFrame, order: int) -> DataFrame:
    """Explode each n-gram into one row per ``depth``, with its ``symbol`` and the ``context`` of that many bytes."""
    full_context = shiftright("unit", 8)
    contexts = array(
        *(full_context % _ALPHABET_SIZE**depth for depth in range(order + 1))
    )
    symbol = (col("unit") % _ALPHABET_SIZE).alias("symbol")
    return ngrams.select("*", symbol, posexplode(contexts).alias("depth", "context"))


@stored_result
def _build_context_trie(docs: DataFrame, order: int) -> DataFrame:
    """Build a trie with one row per context. Dropping a context's oldest byte gives its parent.

    ``followers`` maps each next byte to its count, and ``total`` is their sum. ``ruled_out`` sums the
    same bytes' counts in the parent, which are excluded there after an escape from this context.
    """
    ngrams = count_units(docs, partial(_byte_ngrams, order=order), "bigint")
    edges = (
        _explode_contexts(ngrams, order)
        .groupBy("depth", "context", "symbol")
        .agg(F.sum("count").alias("count"))
    )
    parent = col("context") % expr("shiftleft(1L, 8 * greatest(depth - 1, 0))")
    sibling_window = Window.partitionBy("depth", parent, "symbol")
    return (
        edges.withColumn("in_parent", F.sum("count").over(sibling_window))
        .groupBy("depth", "context")
        .agg(
            map_from_entries(collect_list(struct("symbol", "count"))).alias(
                "followers"
            ),
            F.sum("count").alias("total"),
            F.sum("in_parent").alias("ruled_out"),
        )
    )


def _score_ngrams(ngrams: DataFrame, trie: DataFrame, order: int) -> DataFrame:
    """Compute each n-gram's ``score`` by backing off from its longest known context toward the trie root."""
    joined = lookup_join(
        _explode_contexts(ngrams, order), trie, ["depth", "context"], "left"
    )
    node_struct = struct(
        "depth",
        try_element_at("followers", col("symbol")).alias("count"),
        size("followers").alias("distinct"),
        "total",
        "ruled_out",
    )
    nodes = sort_array(collect_list(when(isnotnull("total"), node_struct)), asc=False)

    def make_state(
        score: Column, is_coded: Column, symbols: Column, counts: Column
    ) -> Column:
        return struct(
            score.alias("score"),
            is_coded.alias("coded"),
            symbols.alias("symbols"),
            counts.alias("counts"),
        )

    def visit_node(acc: Column, node: Column) -> Column:
        n_distinct = node["distinct"] - acc["symbols"]
        denominator = node["total"] - acc["counts"] + n_distinct
        log_prob = when(
            n_distinct > 0, log10(coalesce(node["count"], n_distinct) / denominator)
        ).otherwise(0.0)
        updated = make_state(
            acc["score"] + log_prob,
            isnotnull(node["count"]),
            node["distinct"],
            node["ruled_out"],
        )
        return when(acc["coded"], acc).otherwise(updated)

    def finish(acc: Column) -> Column:
        return acc["score"] - when(acc["coded"], 0.0).otherwise(
            log10(_ALPHABET_SIZE - acc["symbols"])
        )

    initial_state = make_state(lit(0.0), lit(False), lit(0), lit(0).cast("bigint"))
    paths = joined.groupBy("unit").agg(nodes.alias("nodes"))
    return paths.select(
        "unit", aggregate("nodes", initial_state, visit_node, finish).alias("score")
    )
