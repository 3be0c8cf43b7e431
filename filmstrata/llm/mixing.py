"""Mix sources to target weights, where a document may belong to several sources.

Documents are aggregated by membership pattern. A minimum-cost flow routes each pattern's words to
the source quotas, and a seeded sample of each pattern's documents then fills its flows.
"""

from __future__ import annotations

import math
from collections import Counter, deque
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, cycle
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_sort,
    broadcast,
    ceil,
    col,
    count,
    floor,
    get,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from filmstrata.llm.corpus import other_columns, text_or_empty, word_count
from filmstrata.session import materialize, create_metadata_df

Source = str | None
Pattern = tuple[Source, ...]
Weights = Callable[[Sequence[Source]], Mapping[Source, float]]

_PLAN_SCHEMA = (
    "pattern array<string>, pattern_no int, capacity bigint, buckets int, "
    "shares array<struct<source: string, until: bigint>>"
)
_DRAW_BITS = 52


class Mix(NamedTuple):
    """The ``documents`` with their sampling results, and ``source_size``, ``target`` and ``routed`` words per ``source``."""

    documents: DataFrame
    sources: DataFrame


def round_robin_weights(*weights: float) -> Weights:
    """Return a function that assigns ``weights`` to sources in order, cycling as needed."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def mix_sources(
    docs: DataFrame,
    weights: Weights | Mapping[Source, float],
    volume: float = 1.0,
    max_epochs: int = 2,
    memberships: Column | None = None,
    carry: Sequence[Column | str] | None = None,
    seed: int = 0,
    max_patterns: int = 100_000,
) -> Mix:
    """Compute how many times to sample each document for a mix of ``volume`` times the total word count.

    ``weights`` maps sources to weights, or computes that mapping from the sources in code point order,
    nulls last. A source without a weight gets no quota. ``memberships`` lists a document's sources and
    defaults to just its ``source``. The flow is solved on one row per pattern, and more than
    ``max_patterns`` patterns raise a ValueError.

    Every row is returned with the columns in ``carry`` (all by default), its ``size`` in words, its
    ``copies`` (at most ``max_epochs``) and the source that each copy is ``drawn_for``; these overwrite
    input columns with the same names. Documents are never split, so a flow is off by at most half a
    document at either end. The same seed gives the same sample, regardless of partitioning.

    A null source is treated as its own source, and null or empty memberships map to it. Null and
    empty texts have size 0 and are never sampled. Duplicate rows and rows with a null id are treated
    like any other document. Empty input gives an empty mix.
    """
    spark = docs.sparkSession
    doc_sources = (array("source") if memberships is None else memberships).cast(
        "array<string>"
    )
    pattern = when(
        F.size(doc_sources) > 0, array_sort(array_distinct(doc_sources))
    ).otherwise(array(lit(None)))
    sized_docs = docs.select(
        struct(
            *(
                other_columns(docs, "size", "copies", "drawn_for")
                if carry is None
                else carry
            )
        ).alias("row"),
        pattern.alias("pattern"),
        word_count(text_or_empty()).alias("size"),
        shiftrightunsigned(
            xxhash64(lit(seed), "doc_id", "text"), 64 - _DRAW_BITS
        ).alias("draw"),
    )
    sized_docs = materialize(sized_docs, "sized")

    pattern_stats = (
        sized_docs.groupBy("pattern")
        .agg(F.sum("size"), count("*"))
        .orderBy("pattern")
        .take(max_patterns + 1)
    )
    if len(pattern_stats) > max_patterns:
        raise ValueError(
            f"the documents have more than {max_patterns} patterns of sources"
        )
    capacities = {tuple(members): size for members, size, _ in pattern_stats}
    source_sizes: Counter[Source] = Counter()
    for members, size in capacities.items():
        source_sizes.update(dict.fromkeys(members, size))

    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    word_budget = Fraction(str(volume)) * sum(capacities.values())
    limits = {source: max_epochs * source_sizes[source] for source in sources}
    targets = allocate_capped_quotas(
        word_budget, weights(sources) if callable(weights) else weights, limits
    )
    flows = route_words(
        capacities,
        {source: round(target) for source, target in targets.items()},
        max_epochs,
    )

    plan = []
    for pattern_no, (members, size, doc_count) in enumerate(pattern_stats):
        share_ends = accumulate(flows[source][tuple(members)] for source in members)
        plan.append(
            (
                members,
                pattern_no,
                size,
                math.isqrt(doc_count),
                list(zip(members, share_ends)),
            )
        )
    summary = [
        (source, source_sizes[source], float(targets[source]), flows[source].total())
        for source in sources
    ]
    return Mix(
        _sample_documents(
            sized_docs.join(
                broadcast(create_metadata_df(spark, plan, _PLAN_SCHEMA)), "pattern"
            ),
            max_epochs,
        ),
        create_metadata_df(
            spark,
            summary,
            "source string, source_size bigint, target double, routed bigint",
        ),
    )


def allocate_capped_quotas(
    budget: Fraction, weights: Mapping[Source, float], limits: Mapping[Source, int]
) -> dict[Source, Fraction]:
    """Allocate ``budget`` by weight, redistributing any excess over a source's limit among the other sources."""
    positive_weights = {
        source: Fraction(weights[source])
        for source in limits
        if weights.get(source, 0) > 0
    }
    quotas = dict.fromkeys(limits, Fraction(0))
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: limits[source] / positive_weights[source]
    ):
        quotas[source] = min(
            Fraction(limits[source]),
            budget * positive_weights[source] / remaining_weight,
        )
        budget = budget - quotas[source]
        remaining_weight = remaining_weight - positive_weights[source]
    return quotas


def route_words(
    capacities: Mapping[Pattern, int],
    quotas: Mapping[Source, int],
    max_epochs: int,
    steps_per_epoch: int = 16,
) -> dict[Source, Counter[Pattern]]:
    """Return how many words each source takes from each pattern in a minimum-cost maximum flow.

    A pattern's capacity is released in steps of a fraction of an epoch, and a word in step k costs k,
    so the cost of repetition is convex. All other edges have zero cost. A shortest augmenting path
    therefore starts at the cheapest remaining step, and the steps can be saturated in order.
    """
    flows: dict[Source, Counter[Pattern]] = {source: Counter() for source in quotas}
    unmet_quotas = dict(quotas)
    used_capacity = Counter()
    active_patterns = dict(capacities)
    for step in range(1, max_epochs * steps_per_epoch + 1):
        for pattern, capacity in list(active_patterns.items()):
            while (
                residual := capacity * step // steps_per_epoch - used_capacity[pattern]
            ):
                if not (path := _augmenting_path(pattern, flows, unmet_quotas)):
                    del active_patterns[pattern]
                    break
                last_source = path[-1][2]
                amount = min(
                    residual,
                    unmet_quotas[last_source],
                    *(
                        flows[from_source][via_pattern]
                        for from_source, via_pattern, _ in path[1:]
                    ),
                )
                for _, via_pattern, to_source in path:
                    flows[to_source][via_pattern] += amount
                for from_source, via_pattern, _ in path[1:]:
                    flows[from_source][via_pattern] -= amount
                used_capacity[pattern] += amount
                unmet_quotas[last_source] -= amount
    return flows


def _augmenting_path(
    start_pattern: Pattern,
    flows: Mapping[Source, Counter[Pattern]],
    unmet_quotas: Mapping[Source, int],
) -> list[tuple[Source, Pattern, Source]]:
    """Find the shortest path from ``start_pattern`` to an unmet quota, as (from source, pattern, to source) edges."""
    paths = {source: [(source, start_pattern, source)] for source in start_pattern}
    queue = deque(start_pattern)
    while queue:
        if unmet_quotas[source := queue.popleft()]:
            return paths[source]
        for pattern in +flows[source]:
            for next_source in pattern:
                if next_source not in paths:
                    paths[next_source] = [
                        *paths[source],
                        (source, pattern, next_source),
                    ]
                    queue.append(next_source)
    return []


def _sample_documents(docs_with_plan: DataFrame, max_epochs: int) -> DataFrame:
    """Concatenate each pattern's documents in seeded order, once per epoch, and split the sequence into its flows.

    Each copy is assigned to the flow that contains its midpoint. Offsets use a two-level cumulative
    sum, within and across buckets, so no window partition holds much more than the square root of a
    pattern's document count.
    """
    bucket_keys = ["pattern_no", "bucket"]
    bucketed_docs = docs_with_plan.withColumn(
        "bucket", floor(col("draw") / (1 << _DRAW_BITS) * col("buckets"))
    )
    pattern_window = Window.partitionBy("pattern_no").orderBy("bucket")
    bucket_offsets = bucketed_docs.groupBy(*bucket_keys).agg(
        F.sum("size").alias("words")
    )
    bucket_offsets = bucket_offsets.select(
        *bucket_keys,
        (F.sum("words").over(pattern_window) - col("words")).alias("start"),
    )

    bucket_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy("draw", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    docs_with_offsets = bucketed_docs.withColumn(
        "end", F.sum("size").over(bucket_window)
    ).join(bucket_offsets, bucket_keys)
    midpoint = col("start") + col("end") - ceil(col("size") / 2)

    def find_share(epoch: Column) -> Column:
        position = epoch * col("capacity") + midpoint
        return get(
            F.filter(
                "shares", lambda share: (position < share["until"]) & (col("size") > 0)
            ),
            0,
        )

    drawn_for = array_compact(
        transform(sequence(lit(0), lit(max_epochs - 1)), find_share)
    )["source"]
    sampled_docs = docs_with_offsets.select("row", "size", drawn_for.alias("drawn_for"))
    return sampled_docs.select(
        "row.*", "size", F.size("drawn_for").alias("copies"), "drawn_for"
    )
