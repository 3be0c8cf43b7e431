"""Classify URLs with explicit rules, falling back to per-host path template trees learned from labelled URLs.

The trees for all hosts are built together, one level per iteration, using aggregations and salted joins.
A host's URLs are never collected into a single task.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    isnotnull,
    lit,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    size,
    split,
    struct,
    translate,
    when,
)

from filmstrata.llm.corpus import other_columns, text_or_empty, flatten_struct
from filmstrata.operators.joins import lookup_join
from filmstrata.session import materialize

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Matches long hex IDs (dashes optional) and numbers. They are replaced with "#", which cannot occur in a path.
_VARIABLE_SEGMENT = "[0-9a-fA-F][0-9a-fA-F-]{15,}|[0-9]+"
_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict", "template", "bad_share")


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: Literal["allow", "block"]


class TemplateTree(NamedTuple):
    """The non-wildcard ``branches`` at each level, and the ``bad_share`` of every template and host."""

    branches: list[DataFrame]
    templates: DataFrame
    hosts: DataFrame
    max_depth: int


def learn_templates(
    pages: DataFrame,
    is_bad: Column,
    min_support: int = 5,
    min_z: float = 3.0,
    smoothing: float = 4.0,
    max_depth: int = 8,
) -> TemplateTree:
    """Learn path templates from the ``url`` of every page for which ``is_bad`` is not null.

    Numbers and IDs in a path are normalised to ``#``. A segment gets its own branch if it has at least
    ``min_support`` labelled pages and their bad share differs from that of its siblings (if any) by at
    least ``min_z`` standard errors. The remaining siblings and their subtrees are merged into the
    wildcard branch ``*``. Anything deeper than ``max_depth`` levels is treated as part of the last segment.

    Each template's bad share is smoothed towards its host's, and each host's towards the corpus's, with a
    prior weight of ``smoothing`` pages. Rows are not deduplicated. URLs without a host are ignored.
    """
    labelled = pages.select(
        *_normalised_url_columns(max_depth), is_bad.alias("is_bad")
    ).filter("host != ''")
    patterns = labelled.groupBy("host", "segments").agg(
        count("is_bad").alias("n"), count_if("is_bad").alias("bad")
    )
    patterns = materialize(
        patterns.filter("n > 0").withColumn("template", lit("")), "url-shapes"
    )
    depth, global_bad_share = patterns.agg(
        F.max(size("segments")), F.sum("bad") / F.sum("n")
    ).first()

    branches = []
    for level in range(depth or 0):
        branches.append(
            materialize(
                _significant_branches(patterns, level, min_support, min_z),
                "url-branches",
            )
        )
        patterns = materialize(
            _extend_templates(patterns, branches[level], level), "url-shapes"
        )

    def smooth_bad_share(prior: Column) -> Column:
        return (col("bad") + smoothing * prior) / (col("n") + smoothing)

    hosts = _aggregate_counts(patterns, "host").select(
        "host", smooth_bad_share(lit(global_bad_share or 0.0)).alias("host_share")
    )
    hosts = materialize(hosts, "url-hosts")
    templates = lookup_join(
        _aggregate_counts(patterns, "host", "template"), hosts, ["host"]
    )
    templates = templates.select(
        "host", "template", smooth_bad_share(col("host_share")).alias("bad_share")
    )
    return TemplateTree(
        branches, materialize(templates, "url-templates"), hosts, max_depth
    )


def classify_urls(
    pages: DataFrame,
    tree: TemplateTree,
    rules: Sequence[UrlRule] = (),
    max_bad_share: float = 0.6,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``bad_share`` columns for each ``url``.

    The longest matching rule determines the verdict, with ties broken by rule order. If no rule matches,
    a URL is blocked when its template's bad share (or its host's, for an unseen template) exceeds
    ``max_bad_share``. Null URLs and URLs without ``://`` get an empty host and path. Like URLs from
    unknown hosts, they are allowed with a null share. URLs are never truncated, duplicate rows get the
    same result, input columns that share a name with an output column are overwritten, and empty input
    returns an empty result.
    """
    row = struct(*other_columns(pages, *_OUTPUT_COLUMNS)).alias("row")
    parsed = pages.select(
        row, *_normalised_url_columns(tree.max_depth), _path().alias("path")
    )

    patterns = materialize(
        parsed.select("host", "segments").distinct().withColumn("template", lit("")),
        "url-shapes",
    )
    for level, branches in enumerate(tree.branches):
        patterns = materialize(
            _extend_templates(patterns, branches, level), "url-shapes"
        )
    wildcard_suffix = repeat(lit("/*"), size("segments") - len(tree.branches))
    patterns = patterns.withColumn("template", concat("template", wildcard_suffix))
    patterns = materialize(
        lookup_join(patterns, tree.templates, ["host", "template"], "left"),
        "url-shapes",
    )
    patterns = materialize(
        lookup_join(patterns, tree.hosts, ["host"], "left"), "url-shapes"
    )

    rule = _longest_matching_rule(rules)
    bad_share = coalesce("bad_share", "host_share")
    return flatten_struct(
        lookup_join(parsed, patterns, ["host", "segments"]),
        "row",
        "host",
        "path",
        rule["name"].alias("rule"),
        coalesce(
            rule["verdict"], when(bad_share > max_bad_share, "block"), lit("allow")
        ).alias("verdict"),
        "template",
        bad_share.alias("bad_share"),
    )


def _path() -> Column:
    return regexp_extract(text_or_empty("url"), _HOST_AND_PATH, 2)


def _normalised_url_columns(max_depth: int) -> list[Column]:
    host = regexp_extract(text_or_empty("url"), _HOST_AND_PATH, 1)
    normalised_path = replace(
        regexp_replace(btrim(_path(), lit("/")), _VARIABLE_SEGMENT, "#"),
        lit("*"),
        lit("%2A"),
    )
    return [
        translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        split(normalised_path, "/", max_depth).alias("segments"),
    ]


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        return when(
            is_match,
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return coalesce(
        *map(match_rule, longest_first),
        lit(None).cast("struct<name: string, verdict: string>"),
    )


def _aggregate_counts(patterns: DataFrame, *keys: str) -> DataFrame:
    return patterns.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))


def _significant_branches(
    patterns: DataFrame, level: int, min_support: int, min_z: float
) -> DataFrame:
    """Return the segments at ``level`` that differ significantly from their siblings in a two-proportion z-test."""
    with_segment = patterns.withColumn("segment", get("segments", level)).filter(
        "segment is not null"
    )
    parents = materialize(
        _aggregate_counts(with_segment, "host", "template").toDF(
            "host", "template", "all", "all_bad"
        ),
        "parents",
    )
    children = _aggregate_counts(with_segment, "host", "template", "segment").filter(
        col("n") >= min_support
    )

    segment_pages = col("n")
    sibling_pages = col("all") - col("n")
    pooled_share = col("all_bad") / col("all")
    residual = col("bad") - segment_pages * pooled_share
    variance = (
        pooled_share * (1 - pooled_share) * segment_pages * sibling_pages / col("all")
    )
    is_significant = (sibling_pages == 0) | (
        (variance > 0) & (residual * residual >= min_z**2 * variance)
    )
    return (
        lookup_join(children, parents, ["host", "template"])
        .filter(is_significant)
        .select("host", "template", "segment")
    )


def _extend_templates(
    patterns: DataFrame, branches: DataFrame, level: int
) -> DataFrame:
    """Append the path segment at ``level`` to each ``template``, using ``*`` for segments not in ``branches``."""
    with_segment = patterns.withColumn("segment", get("segments", level))
    joined = lookup_join(
        with_segment,
        branches.withColumn("is_named", lit(True)),
        branches.columns,
        "left",
    )
    branch = when(col("is_named"), col("segment")).when(isnotnull("segment"), "*")
    return joined.withColumn("template", concat_ws("/", "template", branch)).select(
        *patterns.columns
    )
