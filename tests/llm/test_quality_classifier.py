"""Tests for the positive-unlabelled (PU) quality classifier. The low-quality texts are synthetic."""

import random

import pytest
from pyspark.sql.functions import expr, xxhash64

from filmstrata.llm.quality_classifier import (
    classify_quality,
    fit_quality_model,
    score_features,
    text_features,
)
from filmstrata.session import materialize
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import sort_rows, collect_sorted

TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " 17% "),
    lambda text: text[:30] * 25,
]


def make_mixed_quality_documents():
    """Generate document rows, 30% of which are corrupted and have the source "junk"."""
    rng = random.Random(4)
    texts = [generate_text(seed, rng.randint(60, 200)) for seed in range(1500)]
    return [
        (
            (doc_id, rng.choice(TEXT_CORRUPTIONS)(text), "junk")
            if doc_id % 10 < 3
            else (doc_id, text, "good")
        )
        for doc_id, text in enumerate(texts)
    ]


def test_detects_low_quality_text_and_estimates_prior_without_negative_labels(spark):
    training_columns = {
        "trusted": expr("source = 'good' and doc_id < 600"),
        "draw": xxhash64("doc_id"),
    }
    features_df = materialize(
        text_features(documents(spark, make_mixed_quality_documents())).withColumns(
            training_columns
        ),
        "features",
    )
    model = fit_quality_model(features_df, max_fit_rows=700)
    assert model.prior == pytest.approx(0.7, abs=0.04)
    scored_df = score_features(features_df.filter("doc_id >= 600"), model)
    assert scored_df.filter("(score >= 0.5) != (source = 'good')").count() <= 9


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        *make_edge_case_documents(),
        *(
            (doc_id + 10, *rest)
            for doc_id, *rest in make_mixed_quality_documents()[:200]
        ),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    scores = collect_sorted(
        classify_quality(docs_df, docs_df.filter("source in ('good', 'c')")).select(
            "doc_id", "score"
        )
    )
    assert [(doc_id,) for doc_id, _ in scores] == sort_rows(row[:1] for row in rows)
    assert all(0 <= score <= 1 for _, score in scores)
    assert (
        dict(scores)[1] == dict(scores)[2]
        and len({score for doc_id, score in scores if doc_id == 6}) == 2
    )


@pytest.mark.parametrize(
    "rows", [make_edge_case_documents()[:5], []], ids=["odd", "empty"]
)
def test_scores_are_neutral_without_trusted_documents(spark, rows):
    docs_df = documents(spark, rows)
    assert collect_sorted(
        classify_quality(docs_df, docs_df.limit(0)).select("score")
    ) == [(0.5,)] * len(rows)


def test_trains_on_single_trusted_document(spark):
    docs_df = documents(spark, [(1, generate_text(1))])
    assert classify_quality(docs_df, docs_df).first().score > 0.5
