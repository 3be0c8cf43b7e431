"""Audits of captured API pages: completeness, schema drift and quarantine impact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    map_keys,
    regexp_replace,
    sort_array,
    transform,
    when,
)

from filmstrata.functions.json_values import as_object_map
from filmstrata.model import COLLECTIONS, MOVIES, RATINGS
from filmstrata.operators.frames import union_by_name
from filmstrata.operators.joins import lookup_join
from filmstrata.operators.links import traverse_links
from filmstrata.operators.validation import is_valid, validate
from filmstrata.session import materialize
from filmstrata.sources.pages import (
    TRAVERSAL_KEY,
    parse_next_offset,
    explode_page_records,
    read_pages,
    read_records,
    compute_traversal_totals,
)
from filmstrata.sources.tables import read_table


def detect_schema_drift(fetches: DataFrame) -> DataFrame:
    """Return undeclared top-level fields per run and endpoint, with record counts and first-seen timestamps."""
    endpoint = col("endpoint")
    records = explode_page_records(
        read_pages(fetches.filter(endpoint.isin([c.endpoint for c in COLLECTIONS])))
    )
    is_declared = lit(False)
    for collection in COLLECTIONS:
        is_declared |= col("field_name").isin(collection.record.names) & (
            endpoint == collection.endpoint
        )
    return (
        records.withColumn(
            "field_name", explode(map_keys(as_object_map(col("record"))))
        )
        .filter(~is_declared)
        .groupBy("run_id", "endpoint", "field_name")
        .agg(
            count("*").alias("record_count"), F.min("fetched_at").alias("first_seen_at")
        )
    )


def audit_completeness(fetches: DataFrame) -> DataFrame:
    """Count pages and records per traversal and reconcile the record count against the API-reported totals."""
    records_received = col("records_received")
    total_min = col("total_min")
    verdict = (
        when(total_min.isNull(), "unknown")
        .when(total_min != col("total_max"), "unstable")
        .when(records_received < total_min, "short")
        .when(records_received > total_min, "excess")
        .otherwise("complete")
    )
    return (
        read_pages(fetches)
        .groupBy(*TRAVERSAL_KEY)
        .agg(
            count_if("delivered").alias("pages_delivered"),
            count_if(~col("delivered")).alias("pages_failed"),
            coalesce(F.sum("record_count"), lit(0)).alias("records_received"),
            F.min("total").alias("total_min"),
            F.max("total").alias("total_max"),
        )
        .withColumn("verdict", verdict)
    )


def build_resume_plan(fetches: DataFrame) -> DataFrame:
    """Follow each traversal's next-page links from offset 0 and return its progress and resume offset.

    The state is "complete" if the last page reached has no link, "looping" if its link does not
    advance the offset, and "stopped" if it points to a page that was never fetched successfully.
    """
    pages = materialize(
        read_pages(fetches).select(
            *TRAVERSAL_KEY,
            col("page_offset").alias("node"),
            parse_next_offset().alias("link"),
            col("record_count").alias("weight"),
        ),
        "page-links",
    )
    progress = traverse_links(pages.filter(isnotnull("weight")), TRAVERSAL_KEY)
    state = (
        when(isnull("last_node") | (col("last_link") > col("last_node")), "stopped")
        .when(isnull("last_link"), "complete")
        .otherwise("looping")
    )
    traversals = pages.select(*TRAVERSAL_KEY).distinct()
    return traversals.join(progress, list(TRAVERSAL_KEY), "left").select(
        *TRAVERSAL_KEY,
        state.alias("state"),
        when(state == "stopped", coalesce("last_link", lit(0))).alias("resume_offset"),
        coalesce("length", lit(0)).alias("pages_reached"),
        coalesce("weight", lit(0)).alias("records_reached"),
    )


def quarantined_movie_impact(fetches: DataFrame) -> DataFrame:
    """Find movies with only invalid records in each run and count their valid ratings dropped during cleaning."""
    keys = ["run_id", "movie_id"]
    movies = validate(read_records(fetches, MOVIES.endpoint), MOVIES.record)
    quarantined = materialize(
        movies.withColumn("movie_id", col("values.id"))
        .filter("movie_id > 0")
        .groupBy(*keys)
        .agg(count("*").alias("refused_records"), bool_or(is_valid()).alias("accepted"))
        .filter("not accepted"),
        "lost-movies",
    )
    ratings = validate(read_records(fetches, RATINGS.endpoint), RATINGS.record).filter(
        is_valid()
    )
    impact = (
        lookup_join(
            ratings.select("run_id", "values.movie_id", "values.user_id"),
            quarantined.select(*keys),
            keys,
            "left_semi",
        )
        .groupBy(*keys)
        .agg(
            count("*").alias("lost_ratings"),
            count_distinct("user_id").alias("lost_users"),
        )
    )
    return (
        quarantined.drop("accepted")
        .join(impact, keys, "left")
        .fillna(0, ["lost_ratings", "lost_users"])
    )


def error_rates(fetches: DataFrame) -> DataFrame:
    """Compute the count and share of records with each error per run and endpoint, replacing array indices with "*"."""
    validated = union_by_name(
        validate(read_records(fetches, c.endpoint), c.record).select(
            "run_id", "endpoint", "errors"
        )
        for c in COLLECTIONS
    )
    normalized_errors = transform(
        "errors",
        lambda error: error.withField(
            "field_path", regexp_replace(error["field_path"], r"\.[0-9]+", ".*")
        ),
    )
    error_set_counts = validated.groupBy(
        "run_id",
        "endpoint",
        sort_array(array_distinct(normalized_errors)).alias("errors"),
    ).count()
    return (
        error_set_counts.withColumn(
            "records", F.sum("count").over(Window.partitionBy("run_id", "endpoint"))
        )
        .select("*", inline("errors"))
        .groupBy("run_id", "endpoint", "field_path", "error")
        .agg(
            F.sum("count").alias("record_count"),
            (F.sum("count") / F.max("records")).alias("record_share"),
        )
    )


def quarantine_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each field causes records to be quarantined, to help detect API format changes."""
    return error_rates(read_table(spark, data_dir, "api_pages"))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fields returned by the API that are not in the declared schemas."""
    return detect_schema_drift(read_table(spark, data_dir, "api_pages"))


def page_completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each paginated traversal's record count with the totals reported by the API."""
    return audit_completeness(read_table(spark, data_dir, "api_pages"))


def extract_resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each collection's pagination links from the first page to find where to resume an interrupted extract."""
    return build_resume_plan(read_table(spark, data_dir, "api_pages"))


def quarantine_rating_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of valid ratings dropped for each quarantined movie, to help prioritize fixes."""
    return quarantined_movie_impact(read_table(spark, data_dir, "api_pages"))


def verify_irregular_traversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check irregularly paginated traversals for completeness using reported totals, falling back to page links."""
    return compute_traversal_totals(
        read_pages(read_table(spark, data_dir, "irregular_pages"))
    )
