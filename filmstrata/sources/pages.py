"""Read captured responses from the paginated API as pages and records.

A capture logs every fetch, including errors, retries, truncated bodies and duplicate pages.
A page counts as delivered when a fetch has status 200 and its body is a complete JSON object
with a ``data`` array. If several fetches deliver the same page, the earliest one is used.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    max_by,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract,
    struct,
    to_json,
    transform,
    translate,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from filmstrata.functions.json_values import (
    allow_duplicate_keys,
    as_variant_array,
    as_strict_integer,
    bind,
    parse_document,
    parse_long_strings,
    parses_exactly,
)
from filmstrata.functions.text import parse_int64
from filmstrata.operators.frames import first_per_key, with_columns_evaluated_once
from filmstrata.session import register_pickle_by_value
from filmstrata.sources.exact_json import read_body

FETCH_SCHEMA = (
    "fetch_id bigint, run_id string, endpoint string, shard bigint, page_offset bigint, "
    "fetched_at timestamp_ntz, http_status int, next_link string, body string"
)

# A traversal is one shard of a collection, paginated independently from offset 0.
TRAVERSAL_KEY = ("run_id", "endpoint", "shard")
PAGE_KEY = (*TRAVERSAL_KEY, "page_offset")

# Number of hash buckets for page keys, bounded so that any set of buckets can be broadcast.
_PAGE_TAGS = 1 << 22

_VERBATIM = "array<map<string,string>>"
_FALLBACK_PARSE_SCHEMA = f"records array<string>, verbatim {_VERBATIM}, total string"
_PAGE_SUMMARY_TYPE = "struct<offset: bigint, delivered: boolean, record_count: int, total: bigint, leads_back: boolean>"


def read_pages(fetches_df: DataFrame) -> DataFrame:
    """Deduplicate and parse fetches into one row per requested page; see `parse_bodies` for the columns.

    The key columns are enough to find the pages with exactly one HTTP 200 response. These, the vast
    majority, are parsed without a shuffle. Only the remaining pages are shuffled to select a fetch.
    """
    is_http_ok = col("http_status").eqNullSafe(200)
    bucket = pmod(F.hash(*PAGE_KEY), lit(_PAGE_TAGS))
    by_page = (
        fetches_df.select(bucket.alias("_tag"), *PAGE_KEY, "http_status")
        .repartition("_tag")
        .groupBy("_tag", *PAGE_KEY)
    )
    dedup_buckets_df = (
        by_page.agg(count_if(is_http_ok).alias("answers"))
        .where("answers != 1")
        .select("_tag")
        .distinct()
    )
    flagged_df = fetches_df.join(
        broadcast(dedup_buckets_df), bucket == col("_tag"), "left"
    )
    is_fast_path = when(isnotnull("_tag"), False).when(
        is_http_ok, parses_exactly(col("body"))
    )

    fast_path_df = _extract_page_contents(
        flagged_df.where(is_fast_path).drop("_tag"), _parse_body_natively()
    )
    slow_path_df = parse_bodies(
        flagged_df.where(~is_fast_path)
        .drop("_tag")
        .withColumn("body", when(is_http_ok, col("body")))
    )
    return fast_path_df.unionByName(
        first_per_key(
            slow_path_df, PAGE_KEY, [desc("delivered"), is_http_ok.desc(), "fetch_id"]
        )
    )


def parse_bodies(df: DataFrame) -> DataFrame:
    """Replace each ``body`` with ``delivered``, ``data``, ``record_count`` and the ``total`` reported by the API.

    Bodies that Spark would reject or parse with precision loss fall back to a Python parser. For records
    that the fallback has to rewrite, ``verbatim`` keeps the original text by path.
    """
    register_pickle_by_value(read_body.__module__)
    fallback_schema = StructType.fromDDL(_FALLBACK_PARSE_SCHEMA)
    arrow_type = to_arrow_type(fallback_schema)

    def parse_in_python(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = pa.array(
                [read_body(body.as_py()) for body in batch["_unusual"]], arrow_type
            )
            yield batch.drop_columns("_unusual").append_column("_again", pages)

    body = col("body")
    routed_df = df.withColumn(
        "_unusual", when(~parses_exactly(body), make_valid_utf8(body))
    )
    routed_df = routed_df.withColumn("body", when(isnull("_unusual"), body))
    output_schema = StructType(
        [*routed_df.schema.fields[:-1], StructField("_again", fallback_schema)]
    )
    fallback_page = struct(
        transform("_again.records", parse_long_strings).alias("data"),
        col("_again.verbatim").alias("verbatim"),
        parse_int64(col("_again.total")).alias("total"),
    )
    parsed_page = when(isnull("_again"), _parse_body_natively()).otherwise(
        fallback_page
    )
    return _extract_page_contents(
        routed_df.mapInArrow(parse_in_python, output_schema), parsed_page
    ).drop("_again")


@cache
def _parse_body_natively() -> Column:
    def build_page_struct(document: Column) -> Column:
        return struct(
            as_variant_array(document["data"]).alias("data"),
            lit(None).cast(_VERBATIM).alias("verbatim"),
            as_strict_integer(document["total"]).alias("total"),
        )

    return bind(
        parse_document(col("body"), data="data", total="pagination.total"),
        build_page_struct,
    )


def _extract_page_contents(df: DataFrame, parsed_page: Column) -> DataFrame:
    allow_duplicate_keys(df.sparkSession)
    data = col("_page.data")
    page_columns = {
        "delivered": data.isNotNull(),
        "data": data,
        "verbatim": col("_page.verbatim"),
        "record_count": array_size(data),
        "total": when(data.isNotNull(), col("_page.total")),
    }
    return (
        with_columns_evaluated_once(df, {"_page": parsed_page})
        .withColumns(page_columns)
        .drop("body", "_page")
    )


def explode_page_records(
    pages_df: DataFrame, keep_empty_pages: bool = False
) -> DataFrame:
    """Explode pages into one row per record, with ``page_position``, ``record`` (a variant) and ``verbatim``.

    With ``keep_empty_pages``, an empty or undelivered page produces one row with a null position.
    """
    explode = posexplode_outer if keep_empty_pages else posexplode
    exploded_df = pages_df.select(
        "*",
        explode(arrays_zip("data", _verbatim_or_empty())).alias(
            "page_position", "_element"
        ),
    )
    record_columns = {
        "record": col("_element.data"),
        "verbatim": col("_element.verbatim"),
    }
    return exploded_df.withColumns(record_columns).drop("data", "_element")


def _verbatim_or_empty() -> Column:
    return coalesce("verbatim", array().cast(_VERBATIM)).alias("verbatim")


def record_to_json() -> Column:
    """Serialize a record from `explode_page_records` as single-line JSON, preserving the exact source value."""
    return coalesce(translate(col("verbatim")[""], "\r\n", "  "), to_json("record"))


def parse_next_offset() -> Column:
    """Extract the offset parameter from a page's ``next_link``; null if there is none."""
    digits = regexp_extract("next_link", "[?&]offset=([0-9]{1,18})(?![0-9])", 1)
    return when(digits != "", digits.cast("bigint"))


def compute_traversal_totals(pages_df: DataFrame) -> DataFrame:
    """Summarize each traversal: failed pages (``given_up``), records ``received`` and ``announced``, and ``is_whole``.

    Completeness is checked against the last reported total, since a collection may grow while it is fetched.
    If no page reports a total, the traversal must start at 0 and every link must point forward to an existing page.
    """
    offset = col("page_offset")
    next_offset = parse_next_offset()
    offset_entries = array(
        struct(
            offset.alias("offset"),
            "delivered",
            "record_count",
            "total",
            (next_offset <= offset).alias("leads_back"),
        ),
        when(
            next_offset > offset,
            struct(next_offset, *[lit(None)] * 4).cast(_PAGE_SUMMARY_TYPE),
        ),
    )
    by_offset = pages_df.select(
        *TRAVERSAL_KEY, inline(array_compact(offset_entries))
    ).groupBy(*TRAVERSAL_KEY, "offset")
    by_offset = by_offset.agg(
        *(
            F.max(name).alias(name)
            for name in ("delivered", "record_count", "total", "leads_back")
        )
    )
    totals_df = by_offset.groupBy(*TRAVERSAL_KEY).agg(
        count_if(~col("delivered")).alias("given_up"),
        coalesce(F.sum("record_count"), lit(0)).alias("received"),
        max_by("total", when(isnotnull("total"), col("offset"))).alias("announced"),
        (
            (F.min("offset") == 0)
            & (count_if(isnull("delivered") | col("leads_back")) == 0)
        ).alias("links_up"),
    )
    is_complete = (col("given_up") == 0) & coalesce(
        col("received") == col("announced"), "links_up"
    )
    return totals_df.withColumn("is_whole", is_complete).drop("links_up")


def read_records(fetches_df: DataFrame, endpoint: str) -> DataFrame:
    """Read the records from one endpoint's deduplicated pages."""
    return explode_page_records(
        read_pages(fetches_df.where(col("endpoint") == endpoint))
    )
