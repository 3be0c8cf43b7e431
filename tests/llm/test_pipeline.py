"""Tests for the pipeline stages from raw documents to token IDs. The low-quality text is synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from filmstrata.session import materialize
from filmstrata.sources.tables import table_path
from tests.llm.support import (
    documents,
    needs_tokenizers,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_sorted

pytestmark = needs_tokenizers


def test_each_stage_transforms_edge_case_rows_and_preserves_columns(spark):
    injected_rows = [
        (20, generate_text(20, 200), "a"),
        (21, generate_text(20, 200) + "  ", "a"),
        (22, generate_text(20, 200) + " one more", "b"),
        (23, generate_text(23).replace(" ", " $$$ "), "b"),
    ]
    docs_df = input_df = with_clashing_columns(
        documents(spark, [*make_edge_case_documents(), *injected_rows])
    )
    min_id, max_id, ids = -(2**63), 2**63 - 1, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_df.columns
        docs_df = materialize(stage(spark, docs_df, "never read"), name)
        ids.append([doc_id for (doc_id,) in collect_sorted(docs_df.select("doc_id"))])

    assert ids[0] == [min_id, 6, 6, 6, 20, 21, 22, max_id, None, None]
    assert ids[1] == [min_id, 6, 6, 21, 22, max_id, None]
    assert ids[2] == [min_id, 6, 6, 21, None]
    assert Counter(ids[3])[6] == 4 and Counter(ids[2]) <= Counter(ids[3]) <= Counter(
        ids[2] * 2
    )
    assert (
        ids[4] == ids[3] and docs_df.filter("not round_trip or n_tokens = 0").isEmpty()
    )


@pytest.mark.parametrize(
    "rows",
    [[(1, generate_text(1)), (2, generate_text(1)), (3, "short")], []],
    ids=["copies", "empty"],
)
def test_pipeline_runs_end_to_end(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(table_path(str(tmp_path), "documents"))
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == ({1} if rows else set())
