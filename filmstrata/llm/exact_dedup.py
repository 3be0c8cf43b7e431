"""Exact deduplication by most-significant-digit (MSD) radix partitioning, comparing raw bytes rather than hashes."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    substr,
    substring,
    when,
)

from filmstrata.llm.corpus import (
    other_columns,
    row_key,
    stored_result,
    text_or_empty,
    remove_whitespace,
)
from filmstrata.operators.joins import lookup_join
from filmstrata.session import materialize

_DIGIT_GROWTH = 32
_MAX_DIGIT_WIDTH = 4 << 20


@stored_result
def exact_duplicates(docs: DataFrame, first_digit_bytes: int = 128) -> DataFrame:
    """Group documents whose texts are identical after removing all ASCII whitespace.

    Returns every row with ``text`` replaced by ``keep_id``, ``group_size`` and ``kept``, overwriting
    input columns with those names. Exactly one row per group is marked as kept: the one with the
    most code points, with ties broken by smallest ``doc_id`` (nulls last). Repeated rows count as
    duplicates. Null, empty and blank texts form one group. Texts are compared in full regardless
    of length, and empty input produces an empty result.
    """
    payload = struct(
        struct(*other_columns(docs, "text", "keep_id", "group_size", "kept")).alias(
            "row"
        ),
        struct(
            (-length(text_or_empty())).alias("shortness"), row_key().alias("key")
        ).alias("rank"),
    )
    keyed = docs.select(
        payload.alias("payload"),
        remove_whitespace(text_or_empty()).cast("binary").alias("rest"),
    )
    grouped = _radix_groups(keyed, first_digit_bytes)

    duplicates = grouped.filter("size > 1")
    keys = ["level", "group"]
    min_rank = F.min(struct("payload.rank", "row_no")).alias("best")
    canonical = (
        duplicates.groupBy(*keys)
        .agg(min_rank)
        .select(*keys, "best.rank.key.doc_id", col("best.row_no").alias("won"))
    )
    joined = lookup_join(duplicates, materialize(canonical, "winners"), keys)
    singletons = grouped.filter("size = 1").select(
        "payload.row", "payload.rank.key.doc_id", "size", lit(True)
    )
    return (
        singletons.union(
            joined.select("payload.row", "doc_id", "size", col("row_no") == col("won"))
        )
        .toDF("row", "keep_id", "group_size", "kept")
        .select("row.*", "keep_id", "group_size", "kept")
    )


def _radix_groups(df: DataFrame, digit_bytes: int) -> DataFrame:
    """Group rows by identical ``rest`` bytes, returning each ``payload`` with its ``level``, ``group`` and ``size``.

    Each level splits the unresolved groups by their next digit. A group is resolved once it has one row
    or no bytes left, so most rows finish at the first level. The digit width grows at each level to
    limit the number of passes. Groups are only counted and joined; their rows are never collected.
    """
    keys, resolved = ["group", "digit", "ended"], []
    df = df.withColumn("group", lit(0).cast("bigint"))
    for level in count():
        digits = df.select(
            "payload",
            "group",
            substring("rest", 1, digit_bytes).alias("digit"),
            (octet_length("rest") <= digit_bytes).alias("ended"),
            substr("rest", lit(digit_bytes + 1)).alias("rest"),
        )
        sizes = digits.groupBy(*keys).agg(F.count("*").alias("size")).filter("size > 1")
        subgroups = materialize(
            sizes.withColumn("subgroup", monotonically_increasing_id()), "digits"
        )
        regrouped = lookup_join(digits, subgroups, keys, "left").select(
            "payload",
            col("subgroup").alias("group"),
            coalesce("size", lit(1)).alias("size"),
            when(isnotnull("subgroup") & ~col("ended"), col("rest")).alias("rest"),
            monotonically_increasing_id().alias("row_no"),
        )
        level_rows = materialize(regrouped, "level")
        resolved.append(
            level_rows.filter("rest is null")
            .drop("rest")
            .withColumn("level", lit(level))
        )
        if subgroups.filter("not ended").isEmpty():
            return reduce(DataFrame.union, resolved)
        df = level_rows.filter("rest is not null")
        digit_bytes = min(digit_bytes * _DIGIT_GROWTH, _MAX_DIGIT_WIDTH)
