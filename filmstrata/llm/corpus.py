"""Corpus table schemas and column expressions shared by all corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import copy_context
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    crc32,
    expr,
    isnull,
    lit,
    min_by,
    pmod,
    regexp_extract_all,
    replace,
    size,
    struct,
    to_json,
    transform,
    xxhash64,
)

from filmstrata.operators.joins import lookup_join
from filmstrata.session import materialize, scratch_scope, session_settings
from filmstrata.sources.files import read_parquet
from filmstrata.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

_BITMAP_WORDS = 1 << 21

# Delete shuffle files as soon as their query finishes, and send text to Python workers in small batches.
_LOW_RESOURCE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": 12 << 20,
}


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return read_parquet(spark, SCHEMAS[name], table_path(data_dir, name))


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD), 0)


def word_count(text: Column) -> Column:
    return size(split_words(text)).cast("bigint")


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace. Literal replacement works on bytes, avoiding the decoding a regex would need."""
    for space in " \t\n\v\f\r":
        text = replace(text, lit(space))
    return text


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it for every array element."""
    return transform(array(value), lambda x: body(x))[0]


def is_held_out(num_folds: int) -> Column:
    """Check whether a document is in the holdout fold, which is excluded from training. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        1
    )


def other_columns(df: DataFrame, *excluded: str) -> list[Column]:
    """Return all columns except ``excluded``, quoting names to handle special characters."""
    return [
        col("`" + name.replace("`", "``") + "`") for name in df.drop(*excluded).columns
    ]


def flatten_struct(
    df: DataFrame, struct_col: str, *extra_cols: Column | str
) -> DataFrame:
    """Expand ``struct_col`` and append ``extra_cols``, which are resolved first to avoid ambiguity with its fields."""
    packed = df.select(
        col(struct_col).alias("fields"), struct(*extra_cols).alias("results")
    )
    return packed.select("fields.*", "results.*")


def row_key() -> Column:
    """Build a key that distinguishes documents even if ids repeat. It sorts by ``doc_id``, nulls last."""
    return struct(
        isnull("doc_id").alias("no_id"),
        col("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def stored_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and clean up its scratch tables and shuffle files after use."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        spark = df.sparkSession
        caller_context = copy_context()
        with session_settings(spark, _LOW_RESOURCE_SETTINGS), scratch_scope(spark):
            return caller_context.run(
                materialize, operator(df, *args, **kwargs), "result"
            )

    return wrapper


def deduplicate_with(
    docs: DataFrame, mark_duplicates: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the rows of ``docs`` that ``mark_duplicates`` flags as ``kept``, preserving all columns.

    When one of several rows with the same id and text is kept, the smallest JSON representation breaks the tie.
    A bounded bitmap acts as a Bloom filter: most rows pass without a shuffle, and only hits need an exact lookup.
    """
    marked = mark_duplicates(docs.select("doc_id", "text", row_key().alias("key")))
    keep_flags = marked.groupBy("key").agg(
        F.max("kept").alias("one_stays"), F.min("kept").alias("all_stay")
    )
    duplicate_keys = materialize(
        keep_flags.filter("not all_stay").drop("all_stay"), "losses"
    )

    word = pmod(xxhash64("key"), lit(_BITMAP_WORDS)).alias("word")
    bit = expr("shiftleft(1L, hash(key) & 63)")
    bitmap = materialize(
        duplicate_keys.groupBy(word).agg(bit_or(bit).alias("bits")), "bitmap"
    )
    keyed = docs.select(
        row_key().alias("key"), struct(*other_columns(docs)).alias("row")
    )
    keyed = keyed.select("*", word).join(broadcast(bitmap), "word", "left")
    is_candidate = coalesce("bits", lit(0)).bitwiseAND(bit) != 0
    candidates = keyed.filter(is_candidate).select("key", "row")

    false_positives = lookup_join(
        candidates, duplicate_keys.select("key"), ["key"], "left_anti"
    )
    deduplicated = (
        keyed.filter(~is_candidate).select("row").union(false_positives.select("row"))
    )
    tied_keys = duplicate_keys.filter("one_stays").select("key")
    if not tied_keys.isEmpty():
        tied_rows = lookup_join(candidates, tied_keys, ["key"], "left_semi")
        deduplicated = deduplicated.union(
            tied_rows.groupBy("key").agg(min_by("row", to_json("row"))).drop("key")
        )
    return deduplicated.select("row.*")
