"""Counting and scoring for language models whose score is a sum over text units (e.g. words or n-grams).

A model is stored as a DataFrame of any size. A bounded number of its most frequent units are broadcast
and summed map-side. The remaining units are looked up with a join, which therefore has no hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    struct,
)

from filmstrata.llm.batches import (
    split_batches,
    list_array,
    tokenize_lowercase,
    map_texts,
)
from filmstrata.llm.corpus import other_columns, stored_result, text_or_empty
from filmstrata.operators.joins import lookup_join
from filmstrata.session import materialize

_COUNTS_PER_TASK = 1 << 20
# Units below this count are cheaper to join than to broadcast to every executor.
_MIN_BROADCAST_COUNT = 4

UnitTokenizer = Callable[[pa.Array], pa.ListArray]


class TextModel(NamedTuple):
    """An additive language model whose ``units`` tokenizer splits each text into one or more units.

    ``known`` is the vocabulary: one row per ``unit`` seen in training, with its ``count`` and value columns.
    ``values_of`` returns those values for any DataFrame of distinct units, including out-of-vocabulary ones.
    """

    units: UnitTokenizer
    known: DataFrame
    values_of: Callable[[DataFrame], DataFrame]

    @property
    def values(self) -> list[str]:
        return self.known.drop("unit", "count").columns


@stored_result
def count_units(docs: DataFrame, units: UnitTokenizer, unit_type: str) -> DataFrame:
    """Return the ``count`` of each ``unit`` in all texts, pre-aggregating in a bounded buffer before the shuffle."""

    def merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
        totals = (
            pa.concat_tables(partial_counts)
            .group_by("unit", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return totals.select(["unit", "count_sum"]).rename_columns(["unit", "count"])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts: list[pa.Table] = []
        for chunk in split_batches(batches):
            partial_counts.append(
                pa.table(
                    pc.value_counts(units(chunk.column(0)).values).flatten(),
                    ["unit", "count"],
                )
            )
            if sum(map(len, partial_counts)) > _COUNTS_PER_TASK:
                partial_counts = [merge_counts(partial_counts)]
                if 2 * len(partial_counts[0]) > _COUNTS_PER_TASK:
                    yield from partial_counts.pop().to_batches()
        if partial_counts:
            yield from merge_counts(partial_counts).to_batches()

    counts = docs.select(text_or_empty().cast("binary").alias("text")).mapInArrow(
        count_partition, f"unit {unit_type}, count bigint"
    )
    return counts.groupBy("unit").agg(F.sum("count").alias("count"))


@stored_result
def score_texts(
    docs: DataFrame, models: Sequence[TextModel], broadcast_units: int = 1 << 19
) -> DataFrame:
    """Replace ``text`` with each model's values summed over its units, in a single pass over the texts.

    At most ``broadcast_units`` units per model are broadcast; this limit affects the sums only through
    rounding. Input columns that share a name with a value column are overwritten. Null texts are treated
    as empty, long texts are not truncated, each row is scored independently regardless of its other
    columns, and empty input returns an empty result.
    """
    sc = docs.sparkSession.sparkContext
    broadcasts = [
        (model.units, sc.broadcast(_most_frequent_units(model.known, broadcast_units)))
        for model in models
    ]

    def score_batch(texts: pa.Array) -> list:
        return [
            column
            for units, broadcast in broadcasts
            for column in _sum_unit_values(units(texts), broadcast.value)
        ]

    value_columns = [name for model in models for name in model.values]
    fields = [
        field
        for index, model in enumerate(models)
        for field in (
            f"rare_{index} array<{model.known.schema['unit'].dataType.simpleString()}>",
            *(f"{name} double" for name in model.values),
        )
    ]
    packed = docs.select(
        "text",
        struct(
            lit(0).alias("text"), *other_columns(docs, "text", *value_columns)
        ).alias("row"),
    )
    partial_scores = map_texts(packed, "text", score_batch, ", ".join(fields))
    partial_scores = materialize(
        partial_scores.withColumn("row_no", monotonically_increasing_id()),
        "partial-scores",
    )
    for _, broadcast in broadcasts:
        broadcast.destroy()

    score_terms = partial_scores.select("row_no", *value_columns)
    for index, model in enumerate(models):
        rare_units = partial_scores.select(
            "row_no", explode(f"rare_{index}").alias("unit")
        )
        rare_values = materialize(
            model.values_of(rare_units.select("unit").distinct()), "rare-units"
        )
        score_terms = score_terms.unionByName(
            lookup_join(rare_units, rare_values, ["unit"]).drop("unit"),
            allowMissingColumns=True,
        )
    scores = score_terms.groupBy("row_no").agg(
        *(F.sum(name).alias(name) for name in value_columns)
    )
    cast_columns = [
        col(name).cast(model.known.schema[name].dataType)
        for model in models
        for name in model.values
    ]
    return (
        partial_scores.select("row_no", "row")
        .join(scores, "row_no")
        .select("row.*", *cast_columns)
        .drop("text")
    )


def _most_frequent_units(vocab: DataFrame, limit: int) -> pd.DataFrame:
    """Collect the values of up to ``limit`` most frequent units, choosing the cutoff from a count histogram."""
    vocab = vocab.where(col("count") >= _MIN_BROADCAST_COUNT)
    bucket = floor(8 * log2("count"))
    histogram = sorted(vocab.groupBy(bucket).agg(count("*")).collect(), reverse=True)
    num_buckets = sum(
        total <= limit for total in accumulate(size for _, size in histogram)
    )
    frequent_units = (
        vocab.where(bucket >= histogram[num_buckets - 1][0])
        if num_buckets
        else vocab.limit(0)
    )
    return (
        frequent_units.drop("count")
        .toArrow()
        .to_pandas()
        .set_index("unit")
        .astype(float)
    )


def _sum_unit_values(units: pa.ListArray, lookup: pd.DataFrame) -> list:
    """Return, for each text, the units missing from ``lookup`` and each value's sum over the matched units."""
    offsets = units.offsets.to_numpy()
    encoded = units.values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    lookup_indices = lookup.index.get_indexer(
        encoded.dictionary.to_numpy(zero_copy_only=False)
    )
    is_matched = lookup_indices >= 0
    rare_indices = np.flatnonzero(~is_matched[codes])
    columns = [
        list_array(
            np.searchsorted(rare_indices, offsets), units.values.take(rare_indices)
        )
    ]
    for name in lookup:
        values = np.zeros(len(lookup_indices))
        values[is_matched] = lookup[name].to_numpy()[lookup_indices[is_matched]]
        columns.append(np.add.reduceat(values[codes], offsets[:-1]))
    return columns


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into words and append an empty token as the end-of-text marker."""
    words = tokenize_lowercase(texts)
    offsets = words.offsets.to_numpy()
    num_words = len(words.values)
    with_end_token = pa.concat_arrays([words.values, pa.array([b""])])
    return list_array(
        offsets + np.arange(len(offsets)),
        with_end_token.take(np.insert(np.arange(num_words), offsets[1:], num_words)),
    )


def train_word_baseline(docs: DataFrame) -> tuple[TextModel, int]:
    """Train a unigram baseline with add-0.5 smoothing and return it with the training token count.

    The value columns are ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``, a log10
    probability. Tokens are ASCII-lowercased words, plus one end-of-text token per text.
    """
    counts = count_units(docs, _tokenize, "binary")
    total_tokens, vocab_size = counts.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    word_count = coalesce("count", lit(0))
    value_columns = [
        lit(1).cast("bigint").alias("n_tokens"),
        (word_count > 0).cast("bigint").alias("n_known"),
        log10((word_count + 0.5) / (total_tokens + 0.5 * (vocab_size + 1))).alias(
            "base_score"
        ),
    ]

    def lookup_values(units: DataFrame) -> DataFrame:
        return units.join(counts.hint("merge"), "unit", "left").select(
            "unit", *value_columns
        )

    return (
        TextModel(
            _tokenize, counts.select("unit", "count", *value_columns), lookup_values
        ),
        total_tokens,
    )
