from collections import defaultdict

import pytest

from filmstrata.llm.line_dedup import remove_shared_lines, find_cross_site_lines
from tests.llm.support import documents, make_edge_case_documents, with_clashing_columns
from tests.support import sort_rows, collect_sorted

BOILERPLATE_DOCUMENTS = [
    (10, "Notice\nown\n\n  Notice\r\nhouse rule", "a"),
    (11, "house rule\nhouse rule\n", "a"),
    (12, "Notice", "b"),
    (13, "\nnotice\n \n", "c"),
]


def reference_line_dedup(rows, min_sites):
    sites_by_line = defaultdict(set)
    for _, text, source in rows:
        for line in (text or "").encode().split(b"\n"):
            sites_by_line[line.strip()].add(source)
    sites_by_line.pop(b"", None)
    for doc_id, text, _ in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(sites_by_line[line.encode().strip()]) < min_sites
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        ), "extra"


@pytest.mark.parametrize(
    "rows",
    [[*make_edge_case_documents(), *BOILERPLATE_DOCUMENTS], []],
    ids=["odd", "empty"],
)
def test_line_dedup_matches_reference_with_edge_cases_and_column_name_collisions(
    spark, no_broadcast, rows
):
    cleaned = remove_shared_lines(
        with_clashing_columns(documents(spark, rows)), min_sites=2
    )
    actual = collect_sorted(
        cleaned.select("doc_id", "text", "n_lines", "n_removed", "positions")
    )
    assert actual == sort_rows(reference_line_dedup(rows, 2))


def test_falls_back_to_exact_counts_with_low_precision_sketch(spark):
    occurrences = spark.range(1, 400).selectExpr(
        "id AS line", "explode(sequence(id * 1000, id * 1001 - 1)) AS site"
    )
    result = find_cross_site_lines(
        occurrences.union(occurrences), min_sites=200, sketch_bits=7
    )
    assert collect_sorted(result) == [(line,) for line in range(200, 400)]
