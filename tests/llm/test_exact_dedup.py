import random
from collections import defaultdict

import pytest

from filmstrata.llm.exact_dedup import exact_duplicates
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    with_clashing_columns,
    split_words,
)
from tests.support import sort_rows, collect_sorted

RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups["".join(split_words(text))].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    ranked = [sorted(group) for group in groups.values()]
    return sort_rows(
        (doc[2], group[0][2], len(group), not rank)
        for group in ranked
        for rank, doc in enumerate(group)
    )


def test_grouping_matches_reference_across_common_prefix_lengths(spark, no_broadcast):
    rng = random.Random(1)
    base_texts = [
        "é" * length + suffix
        for length in (0, 1, 2, 16, 17, 40, 528, 529, 600)
        for suffix in ("", "a", "b", "\x00")
    ]
    texts = [
        rng.choice(" \t\n\v\f\r").join(text[:3]) + text[3:] + " " * rng.randrange(3)
        for text in base_texts * 3
    ]
    rows = list(enumerate([*texts, *["hot"] * 100, "a\u00a0", "A"]))
    assert collect_sorted(
        exact_duplicates(documents(spark, rows), first_digit_bytes=1).select(
            RESULT_COLUMNS
        )
    ) == reference_exact_dedup(rows)


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_handles_edge_cases_and_column_name_collisions(spark, rows):
    result = exact_duplicates(with_clashing_columns(documents(spark, rows)))
    assert collect_sorted(result.select(RESULT_COLUMNS)) == reference_exact_dedup(rows)
    assert "text" not in result.columns and result.filter(
        "size = 'extra'"
    ).count() == len(rows)
