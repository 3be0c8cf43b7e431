"""Remove boilerplate lines that occur across many sites, such as notices and licence lines."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from filmstrata.llm.corpus import (
    let,
    other_columns,
    row_key,
    stored_result,
    text_or_empty,
    flatten_struct,
)
from filmstrata.operators.joins import lookup_join
from filmstrata.session import materialize

# Estimates within this many standard errors of the threshold are verified with an exact count.
_SKETCH_ERROR_MARGIN = 6


def remove_shared_lines(
    docs: DataFrame,
    site: Column | str = "source",
    min_sites: int = 5,
    sketch_bits: int = 12,
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` distinct sites from every ``text``.

    Lines are split on line feeds and compared by a 64-bit hash, ignoring surrounding whitespace.
    Blank lines are always kept, and repeats within one site count only once. Every row is returned
    with its cleaned ``text``, its ``n_lines`` before cleaning and ``n_removed``; these overwrite
    input columns with the same names. A null text is treated as empty, which is one blank line. All
    rows with a null site count as one site. Duplicate rows and rows with a null id are cleaned like
    any other, long texts are not truncated, and empty input gives an empty result.
    """
    row = struct(*other_columns(docs, "text", "n_lines", "n_removed")).alias("row")
    keyed_docs = docs.select(row, row_key().alias("key"), text_or_empty().alias("text"))
    docs_with_positions = lookup_join(
        keyed_docs,
        _shared_line_positions(docs, site, min_sites, sketch_bits),
        ["key"],
        "left",
    )
    removed_positions = coalesce("positions", array().cast("array<int>"))

    def join_remaining_lines(lines: Column) -> Column:
        positions = array_except(sequence(lit(0), size(lines) - 1), removed_positions)
        return array_join(transform(positions, lambda position: lines[position]), "\n")

    lines = split("text", "\n")
    return flatten_struct(
        docs_with_positions,
        "row",
        when(isnull("positions"), col("text"))
        .otherwise(let(lines, join_remaining_lines))
        .alias("text"),
        size(lines).cast("bigint").alias("n_lines"),
        size(removed_positions).cast("bigint").alias("n_removed"),
    )


def find_cross_site_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return each ``line`` that occurs with at least ``min_sites`` distinct values of ``site``.

    Each task builds one HyperLogLog sketch of 2 ** ``sketch_bits`` registers per line, and the
    aggregation merges them, so even the most frequent line costs at most one sketch per task. Only
    lines whose estimate is near the threshold are counted exactly, and those have few sites.
    """
    margin = math.ceil(
        min_sites * _SKETCH_ERROR_MARGIN * 1.04 / math.sqrt(2**sketch_bits)
    )
    estimate = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits))
    approx_counts = occurrences.groupBy("line").agg(estimate.alias("sites"))
    candidates = materialize(
        approx_counts.filter(col("sites") >= min_sites - margin), "spread"
    )

    is_above_margin = col("sites") > min_sites + margin
    borderline_occurrences = lookup_join(
        occurrences,
        candidates.filter(~is_above_margin).select("line"),
        ["line"],
        "left_semi",
    )
    exact_counts = borderline_occurrences.groupBy("line").agg(
        count_distinct("site").alias("sites")
    )
    return (
        candidates.filter(is_above_margin)
        .union(exact_counts.filter(col("sites") >= min_sites))
        .select("line")
    )


def _line_hash(line: Column) -> Column:
    trimmed = btrim(line, lit(" \t\v\f\r"))
    return when(trimmed != "", xxhash64(trimmed))


@stored_result
def _shared_line_positions(
    docs: DataFrame, site: Column | str, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return the ``positions`` of cross-site lines for each document ``key`` that has any."""
    line_hashes = transform(split(text_or_empty(), "\n"), _line_hash).alias("lines")
    hashed_docs = materialize(
        docs.select(row_key().alias("key"), xxhash64(site).alias("site"), line_hashes),
        "lines",
    )
    lines = hashed_docs.select(
        "key", "site", posexplode("lines").alias("position", "line")
    ).filter("line is not null")
    shared_lines = materialize(
        find_cross_site_lines(lines.select("line", "site"), min_sites, sketch_bits),
        "shared-lines",
    )
    matched_lines = lookup_join(lines.drop("site"), shared_lines, ["line"], "left_semi")
    return matched_lines.groupBy("key").agg(collect_set("position").alias("positions"))
