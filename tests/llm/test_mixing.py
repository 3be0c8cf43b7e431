import random
from collections import Counter
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql.functions import split

from filmstrata.llm.mixing import (
    allocate_capped_quotas,
    mix_sources,
    round_robin_weights,
    route_words,
)
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support import sort_rows, collect_sorted


def test_redistributes_excess_until_all_quotas_are_within_caps():
    quotas = allocate_capped_quotas(
        Fraction(60),
        {"a": 3, "b": 2, "c": 1},
        {"a": 10, "b": 25, "c": 100, "unweighted": 100},
    )
    assert quotas == {"a": 10, "b": 25, "c": 25, "unweighted": 0}


@pytest.mark.parametrize("seed", range(12))
def test_route_words_finds_min_cost_max_flow(seed):
    rng = random.Random(seed)
    patterns = [("a", "b"), ("a",), ("b", "c"), ("c",)]
    capacities = {pattern: rng.randint(1, 2) for pattern in patterns}
    quotas = {source: rng.randint(0, 5) for source in "abc"}
    arcs = [(pattern, source) for pattern in patterns for source in pattern]

    def score_flow(amounts):
        pattern_flow, source_flow = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts):
            pattern_flow[pattern] += amount
            source_flow[source] += amount
        if any(pattern_flow[p] > 2 * capacities[p] for p in pattern_flow) or any(
            source_flow[s] > quotas[s] for s in source_flow
        ):
            return -1, 0
        return pattern_flow.total(), -sum(
            i // capacities[p] + 1 for p in pattern_flow for i in range(pattern_flow[p])
        )

    flows = route_words(capacities, quotas, max_epochs=2, steps_per_epoch=1)
    best_score = max(
        map(
            score_flow,
            product(*(range(2 * capacities[pattern] + 1) for pattern, _ in arcs)),
        )
    )
    assert (
        score_flow([flows[source][pattern] for pattern, source in arcs]) == best_score
    )


def test_overlapping_sources_meet_targets_deterministically_across_partition_counts(
    spark,
):
    rng = random.Random(2)
    rows = [
        (
            n,
            generate_text(n, rng.randint(1, 20)),
            rng.choice(["a", "a", "a b", "b c", "c"]),
        )
        for n in range(1500)
    ]

    def mix(num_partitions, seed=0):
        docs = documents(spark, rows).repartition(num_partitions)
        return mix_sources(
            docs,
            {"a": 1, "b": 3, "c": 1},
            1.2,
            memberships=split("source", " "),
            seed=seed,
        )

    sampled, source_stats = mix(2)
    words_by_source = Counter()
    for row in sampled.collect():
        assert row.copies == len(row.drawn_for) <= 2 and set(row.drawn_for) <= set(
            row.source.split()
        )
        for source in row.drawn_for:
            words_by_source[source] += row.size
    total_words = sum(len(split_words(text)) for _, text, _ in rows)
    for source, _, target, allocated in source_stats.collect():
        assert target == pytest.approx(
            1.2 * total_words * (3 if source == "b" else 1) / 5
        )
        assert (
            allocated == round(target) and abs(words_by_source[source] - target) <= 40
        )

    copy_counts = collect_sorted(sampled.select("doc_id", "copies"))
    assert copy_counts == collect_sorted(mix(5).documents.select("doc_id", "copies"))
    assert copy_counts != collect_sorted(
        mix(2, seed=1).documents.select("doc_id", "copies")
    )


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_handles_edge_cases_and_column_name_collisions(spark, rows):
    sampled, source_stats = mix_sources(
        with_clashing_columns(documents(spark, rows)),
        round_robin_weights(3, 1, 2),
        volume=9,
    )
    word_counts = [(doc_id, len(split_words(text))) for doc_id, text, _ in rows]
    assert collect_sorted(
        sampled.select("doc_id", "size", "copies", "draw")
    ) == sort_rows(
        (doc_id, num_words, 2 * bool(num_words), "extra")
        for doc_id, num_words in word_counts
    )
    assert [row.source for row in source_stats.collect()] == (
        ["a", "b", "c", None] if rows else []
    )


def test_raises_when_max_patterns_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2 patterns"):
        mix_sources(documents(spark, make_edge_case_documents()), {}, max_patterns=2)
