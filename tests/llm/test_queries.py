"""Tests for the corpus queries against the sample tables."""

import html
import re
import zlib
from collections import Counter

import duckdb
import pytest

from filmstrata.llm import queries, queries_sql
from filmstrata.llm.corpus import SCHEMAS
from filmstrata.sources.tables import table_path
from tests.llm.support import needs_tokenizers, split_words
from tests.llm.test_language_models import train_reference_baseline, train_reference_ppm
from tests.llm.test_quality_rules import reference_metrics
from tests.support import sort_rows, collect_sorted


def run_sql(data_dir, statement):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        return sort_rows(conn.sql(statement).fetchall())


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_copy_groups, queries_sql.EXACT_COPY_GROUPS),
        (queries.near_copy_components, queries_sql.NEAR_COPY_COMPONENTS),
        (queries.texts_without_shared_lines, queries_sql.TEXTS_WITHOUT_SHARED_LINES),
    ],
    ids=["exact copies", "near copies", "shared lines"],
)
def test_result_matches_sql(spark, small_dir, query, statement):
    assert collect_sorted(query(spark, small_dir)) == run_sql(small_dir, statement)


def test_extracted_main_text_matches_article_element(spark, small_dir):
    expected = []
    for page_id, url, page_html in run_sql(small_dir, "FROM pages"):
        article = re.search("(?s)<article>.*</article>", page_html)[0]
        text = " ".join(split_words(html.unescape(re.sub("<[^>]*>", " ", article))))
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted(queries.page_main_texts(spark, small_dir)) == expected


def test_sampled_size_per_source_is_within_half_a_document_of_target(spark, small_dir):
    rows = queries.source_mix(spark, small_dir).collect()
    sampled_sizes = Counter()
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    for row in rows:
        assert (
            row.taken in (0, row.size, 2 * row.size)
            and row.target <= 2 * row.source_size
        )
        sampled_sizes[row.source] += row.taken
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(row.size for row in rows if row.source == source) / 2 + 1
        )


def test_quality_verdicts_match_base_rules_and_labels(spark, small_dir):
    labelled = run_sql(
        small_dir,
        "SELECT doc_id, text, quality FROM documents LEFT JOIN labels USING (doc_id)",
    )
    verdicts = collect_sorted(queries.quality_verdicts(spark, small_dir))
    for (doc_id, text, quality), actual in zip(labelled, verdicts, strict=True):
        metrics = reference_metrics(text)
        base_failed = metrics[0] < 10 or 100 * metrics[4] > 20 * metrics[0]
        assert actual[:-1] == (doc_id, *metrics, base_failed)
        assert quality is None or actual[-1] == (quality == 1 and not base_failed)


def test_language_model_training_excludes_held_out_documents(spark, small_dir):
    texts = run_sql(small_dir, "SELECT doc_id, text FROM documents")
    docs = [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 5 == 1, text) for doc_id, text in texts
    ]
    train_texts = [text for _, held_out, text in docs if not held_out]
    (baseline, tokens), ppm = train_reference_baseline(
        train_texts
    ), train_reference_ppm(train_texts, 4)
    scores = collect_sorted(queries.language_model_scores(spark, small_dir))
    for (doc_id, held_out, text), row in zip(docs, scores, strict=True):
        n_tokens, n_known, baseline_score = baseline(text)
        assert row == pytest.approx(
            (doc_id, held_out, n_tokens, n_known, tokens, baseline_score, ppm(text)),
            rel=1e-9,
        )


def test_classifier_predicts_both_classes_on_held_out_documents(spark, medium_dir):
    labels = dict(run_sql(medium_dir, "SELECT doc_id, quality FROM labels"))
    predictions = queries.quality_scores(spark, medium_dir).filter("held_out").collect()
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in predictions
        if row.doc_id in labels
    )
    assert (
        confusion_matrix[0, 0] > 9 * confusion_matrix[0, 1]
        and confusion_matrix[1, 1] > 19 * confusion_matrix[1, 0]
    )


def test_every_url_is_classified_and_rules_take_precedence(spark, small_dir):
    rows = queries.url_verdicts(spark, small_dir).collect()
    rule_verdicts = {rule.host + rule.path: rule.verdict for rule in queries.URL_RULES}
    assert sort_rows(row[:1] for row in rows) == run_sql(
        small_dir, "SELECT page_id FROM pages"
    )
    assert all(
        row.verdict
        == rule_verdicts.get(row.rule, "block" if row.bad_share > 0.6 else "allow")
        for row in rows
    )


@needs_tokenizers
def test_tokenization_round_trips_every_sample_document(spark, small_dir):
    encoded_df = queries.piece_segmentations(spark, small_dir).select(
        "doc_id", "round_trip"
    )
    assert collect_sorted(encoded_df) == run_sql(
        small_dir, "SELECT doc_id, true FROM documents"
    )
