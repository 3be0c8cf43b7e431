"""Quality rules applied as a short-circuit cascade, using only column expressions.

Rules are profiled on a sample to measure their cost and which documents they reject. They then run in
descending order of rejections per unit cost, stopping at the first rule that rejects a document.
Profiling affects only the rule order, never which documents are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    explode,
    get,
    greatest,
    isnull,
    java_method,
    least,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from filmstrata.llm.corpus import (
    WORD,
    let,
    text_or_empty,
    remove_whitespace,
    word_count,
    split_words,
)

REPEAT_WINDOW = 5


def _character_counter(char_class: str) -> Callable[[Column], Column]:
    return lambda text: length(regexp_replace(text, f"[^{char_class}]+", ""))


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _window_hashes(tokens: Column) -> Column:
    n_windows = greatest(size(tokens) - (REPEAT_WINDOW - 1), lit(0))
    shifted = [F.slice(tokens, shift + 1, n_windows) for shift in range(REPEAT_WINDOW)]
    return transform(arrays_zip(*shifted), lambda window: xxhash64(window))


def _duplicate_hash_positions(hashes: Column) -> Column:
    """Return the positions of all duplicated hashes in ascending order. Sorting makes equal hashes adjacent."""

    def find_duplicate_positions(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                get(sorted_windows, i - 1)["hash"], get(sorted_windows, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    windows = transform(
        hashes, lambda value, start: struct(value.alias("hash"), start.alias("start"))
    )
    return let(sort_array(windows), find_duplicate_positions)


def _count_covered_words(starts: Column) -> Column:
    increments = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW))
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)


def _count_repeated_words(text: Column) -> Column:
    def count_from_hashes(hashes: Column) -> Column:
        has_duplicates = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_duplicates, let(_duplicate_hash_positions(hashes), _count_covered_words)
        ).otherwise(0)

    return let(let(split_words(text), _window_hashes), count_from_hashes)


METRICS: Mapping[str, Callable[[Column], Column]] = {
    "n_words": word_count,
    # Number of non-whitespace code points.
    "word_chars": lambda text: length(remove_whitespace(text)),
    "n_symbols": _character_counter("#*$%&|<>"),
    "n_letters": _character_counter(r"\p{L}\p{M}"),
    "n_capitals": _character_counter(r"\p{Lu}"),
    # Non-blank lines that duplicate an earlier line.
    "n_dup_lines": _count_duplicate_lines,
    # Words covered by windows that occur more than once in the text, including the first occurrence.
    "n_repeat_words": _count_repeated_words,
}


class Rule(NamedTuple):
    """A named rule. ``rejects`` builds a predicate from `METRICS` and ``text`` columns, keyed by name. Null passes."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


TOO_SHORT = Rule("too_short", lambda cols: cols["n_words"] < 10)
REPETITIVE = Rule(
    "repetitive", lambda cols: 100 * cols["n_repeat_words"] > 20 * cols["n_words"]
)
RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("many_symbols", lambda cols: 100 * cols["n_symbols"] > 5 * cols["word_chars"]),
    Rule("few_letters", lambda cols: 2 * cols["n_letters"] < cols["word_chars"]),
    Rule("mostly_capitals", lambda cols: 2 * cols["n_capitals"] > cols["word_chars"]),
    Rule("overlong_words", lambda cols: cols["word_chars"] > 25 * cols["n_words"]),
    Rule(
        "repeated_lines",
        lambda cols: 2 * cols["n_dup_lines"] > size(split(cols["text"], "\n")),
    ),
)
# Metrics used by several rules. Include them in ``report`` so that they are computed only once.
SHARED_METRICS = ("n_words", "word_chars")


class RuleProfile(NamedTuple):
    """Profiling results for a sample: nanoseconds per rule, and document counts per set of rejecting rules."""

    costs: Mapping[str, int]
    outcomes: Mapping[frozenset[str], int]


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2000,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and the `METRICS` named in ``report``, overwriting columns with those names.

    ``rejected_by`` is the first rule in the cascade that rejects the document. Rule order depends on
    timings from about ``sample_rows`` documents, so it may vary between runs if several rules apply.
    With ``sample_rows=0``, rules run in the given order and ``docs`` is read only once. Reported metrics
    are computed for every document and reused by the rules at no extra cost.

    Rules depend only on the full ``text``. Null is treated as empty, which the default rules reject as
    too short. Duplicate rows get the same result, and empty input returns an empty result.
    """
    metrics = {"text": text_or_empty()} | {
        name: metric(text_or_empty()).cast("bigint") for name, metric in METRICS.items()
    }
    reported_metrics = {name: metrics[name] for name in report}
    metrics |= {name: col(name) for name in report}
    conditions = {rule.name: rule.rejects(metrics) for rule in rules}

    order = list(conditions)
    if order and sample_rows:
        sample = docs.select("text").sample(
            min(1.0, sample_rows / max(docs.count(), 1)), seed=0
        )
        order = cascade_order(
            profile_rules(sample.withColumns(reported_metrics), conditions)
        )
    rejected_by = coalesce(
        *(when(conditions[name], name) for name in order), lit(None).cast("string")
    )
    # The explode blocks predicate pushdown, which would recompute the reported metrics in every rule.
    evaluated = docs.withColumns(reported_metrics).withColumn(
        "rejected_by", explode(array(rejected_by))
    )
    return evaluated.withColumn("kept", isnull("rejected_by"))


def profile_rules(sample: DataFrame, conditions: Mapping[str, Column]) -> RuleProfile:
    """Evaluate every rule on every row in a single job, timing each evaluation on the executor."""

    def nano_time() -> Column:
        return java_method(lit("java.lang.System"), lit("nanoTime")).cast("bigint")

    def time_rule(name: str) -> Column:
        rejected_by = when(conditions[name], name).alias("rule")
        return let(
            nano_time(),
            lambda start_ns: struct(
                rejected_by, (nano_time() - start_ns).alias("cost")
            ),
        )

    trials = sample.select(array(*map(time_rule, conditions)).alias("trials"))
    costs = array(*(F.sum(col("trials")[i]["cost"]) for i in range(len(conditions))))
    outcomes = (
        trials.groupBy(array_compact("trials.rule")).agg(F.count("*"), costs).collect()
    )
    return RuleProfile(
        {
            name: sum(elapsed_ns[i] for _, _, elapsed_ns in outcomes)
            for i, name in enumerate(conditions)
        },
        {frozenset(names): n_docs for names, n_docs, _ in outcomes},
    )


def cascade_order(profile: RuleProfile) -> list[str]:
    """Order rules greedily by remaining documents rejected per unit cost, breaking ties by lowest cost."""
    order: list[str] = []

    def priority_key(name: str) -> tuple[float, int]:
        rejected = sum(
            count
            for names, count in profile.outcomes.items()
            if name in names and names.isdisjoint(order)
        )
        return rejected / max(profile.costs[name], 1), -profile.costs[name]

    while remaining := [name for name in profile.costs if name not in order]:
        order.append(max(remaining, key=priority_key))
    return order
