import math
from collections import Counter, defaultdict

import pytest

from filmstrata.llm.ppm import train_ppm
from filmstrata.llm.text_models import score_texts, train_word_baseline
from filmstrata.session import create_metadata_df
from tests.llm.support import (
    documents,
    split_lowercase_words,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import sort_rows, collect_sorted


def count_ngrams(text, order):
    padded = b"\n" * order + b" ".join(split_lowercase_words(text)) + b"\n"
    return Counter(
        (padded[start : start + order], padded[start + order])
        for start in range(len(padded) - order)
    )


def train_reference_ppm(training_texts, order):
    counts_by_context = defaultdict(Counter)
    for text in training_texts:
        for (context, symbol), count in count_ngrams(text, order).items():
            for start in range(order + 1):
                counts_by_context[context[start:]][symbol] += count

    def compute_probability(context, symbol):
        escape_prob, excluded = 1.0, set()
        for start in range(order + 1):
            counts = {
                candidate: count
                for candidate, count in counts_by_context[context[start:]].items()
                if candidate not in excluded
            }
            if symbol in counts:
                return (
                    escape_prob * counts[symbol] / (sum(counts.values()) + len(counts))
                )
            escape_prob *= (
                len(counts) / (sum(counts.values()) + len(counts)) if counts else 1
            )
            excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    return lambda text: sum(
        count * math.log10(compute_probability(*ngram))
        for ngram, count in count_ngrams(text, order).items()
    )


def train_reference_baseline(training_texts):
    counts = Counter(
        token
        for text in training_texts
        for token in [*split_lowercase_words(text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    def score(text):
        token_counts = [counts[token] for token in [*split_lowercase_words(text), None]]
        return (
            len(token_counts),
            sum(map(bool, token_counts)),
            sum(math.log10((count + 0.5) / smoothed_total) for count in token_counts),
        )

    return score, counts.total()


@pytest.mark.parametrize(
    ("training", "order", "broadcast_units"),
    [
        (make_edge_case_documents()[:8], 4, 50),
        (make_edge_case_documents()[5:8], 1, 10_000),
        ([], 6, 0),
    ],
    ids=["mostly joined", "all broadcast", "untrained"],
)
def test_scores_match_reference_with_edge_cases_and_column_name_collisions(
    spark, training, order, broadcast_units
):
    texts = [text for _, text, _ in training]
    training_df = documents(spark, training)
    (word_model, num_tokens), ppm = train_word_baseline(training_df), train_ppm(
        training_df, order
    )
    scored = score_texts(
        with_clashing_columns(documents(spark, make_edge_case_documents())),
        [word_model, ppm],
        broadcast_units,
    )

    (reference_baseline, expected_num_tokens), reference_ppm = train_reference_baseline(
        texts
    ), train_reference_ppm(texts, order)
    expected = sort_rows(
        (doc_id, "extra", *reference_baseline(text), reference_ppm(text))
        for doc_id, text, _ in make_edge_case_documents()
    )
    actual = collect_sorted(
        scored.select("doc_id", "unit", "n_tokens", "n_known", "base_score", "score")
    )
    assert num_tokens == expected_num_tokens and [row[:4] for row in actual] == [
        row[:4] for row in expected
    ]
    assert [row[4:] for row in actual] == [
        pytest.approx(row[4:], rel=1e-9) for row in expected
    ]


def test_probabilities_sum_to_one_for_each_context(spark):
    model = train_ppm(documents(spark, [(1, generate_text(1, 400))]), order=2)
    contexts = [b"ba", b"a ", b"?a", b"??"]
    ngrams = [
        (int.from_bytes(context) << 8 | symbol,)
        for context in contexts
        for symbol in range(256)
    ]
    totals = Counter()
    for ngram, score in model.values_of(
        create_metadata_df(spark, ngrams, "unit bigint")
    ).collect():
        totals[ngram >> 8] += 10**score
    assert list(totals.values()) == pytest.approx([1] * len(contexts))
    assert score_texts(documents(spark, []), [model]).isEmpty()
