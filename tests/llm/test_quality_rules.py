"""Tests for the quality rule cascade. The low-quality texts are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, length, repeat, sha2

from filmstrata.llm.quality_rules import (
    RULES,
    RuleProfile,
    Rule,
    cascade_order,
    apply_quality_rules,
    profile_rules,
)
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support import sort_rows, get_executed_plan, collect_sorted

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 9),
    "repetitive": f"{generate_text(2, 30)} " * 3,
    "many_symbols": generate_text(3).replace(" ", " | "),
    "few_letters": " ".join(map(str, range(100))),
    "mostly_capitals": generate_text(4).upper(),
    "overlong_words": " ".join(
        generate_text(seed, 9).replace(" ", "") for seed in range(20)
    ),
    "repeated_lines": "".join(
        f"{generate_text(seed, 8)}\nhome\nshare\n" for seed in range(20)
    ),
}


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_random_documents():
    rng = random.Random(3)
    fragments = ["a ", "a ", "b ", "ab\n", "🏮\t", "<#>", " \n", "\r\n", "\u00a0"]
    return [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(90))))
        for doc_id in range(200)
    ]


@pytest.mark.parametrize(
    "rows",
    [[*make_edge_case_documents(), *make_random_documents()], []],
    ids=["odd", "empty"],
)
def test_metrics_match_python_reference_with_edge_cases_and_column_name_collisions(
    spark, rows
):
    result_df = apply_quality_rules(
        with_clashing_columns(documents(spark, rows)), report=METRIC_COLUMNS
    )
    expected = sort_rows((row[0], *reference_metrics(row[1])) for row in rows)
    assert collect_sorted(result_df.select("doc_id", *METRIC_COLUMNS)) == expected
    assert result_df.where("n_words = 0 and kept").isEmpty()


def test_each_rule_rejects_matching_low_quality_text_and_keeps_prose(spark):
    rows = [(0, text, name) for name, text in LOW_QUALITY_TEXTS.items()]
    rows += [(1, generate_text(seed, 10 + seed * 40), None) for seed in range(9)]
    result_df = apply_quality_rules(documents(spark, rows).repartition(2))
    assert LOW_QUALITY_TEXTS.keys() == {rule.name for rule in RULES}
    expected = sort_rows((name, name, not name) for *_, name in rows)
    assert collect_sorted(result_df.select("source", "rejected_by", "kept")) == expected
    assert not any(
        keyword in get_executed_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    costs = {"cheap": 1, "twin": 2, "dear": 50, "rare": 4, "idle": 1}
    outcomes = {
        frozenset({"cheap", "twin"}): 30,
        frozenset({"dear"}): 60,
        frozenset({"rare"}): 1,
        frozenset(): 500,
    }
    assert cascade_order(RuleProfile(costs, outcomes)) == [
        "cheap",
        "dear",
        "rare",
        "idle",
        "twin",
    ]


def test_profile_measures_cost_and_selectivity(spark):
    sample_df = spark.range(200).select(col("id").cast("string").alias("text"))
    conditions = {
        "dear": sha2(repeat("text", 100_000), 512) == "",
        "cheap": length("text") == 1,
    }
    profile = profile_rules(sample_df, conditions)
    assert profile.outcomes == {frozenset({"cheap"}): 10, frozenset(): 190}
    assert profile.costs["dear"] > profile.costs["cheap"] > 0


def test_cascade_short_circuits_after_first_rejection(spark):
    rules = [
        Rule("first", lambda cols: cols["text"] == "x"),
        Rule("later", lambda cols: cols["text"].cast("int") > 0),
    ]
    result_df = apply_quality_rules(
        documents(spark, [(1, "x")]).repartition(1), rules, sample_rows=0
    )
    assert collect_sorted(result_df.select("rejected_by")) == [("first",)]
