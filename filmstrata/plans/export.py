"""Export warehouse data in the source API's formats: movie records and paginated ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, from_json, posexplode, struct

from filmstrata.functions.lists import format_entries
from filmstrata.functions.times import format_http_date, format_iso_timestamp
from filmstrata.model import GENRE_LIST_TYPE, MOVIES
from filmstrata.operators import paging
from filmstrata.operators.ordering import add_global_index
from filmstrata.plans.gold import build_genre_lists
from filmstrata.plans.serve import RATING_ORDER
from filmstrata.session import materialize, new_scratch_path
from filmstrata.sources.ndjson import NdjsonScan, write_ndjson
from filmstrata.sources.tables import read_table, read_tables


def build_movie_records(
    genres: DataFrame, movies: DataFrame, bridge: DataFrame
) -> DataFrame:
    """Build movie records in the API format, with an HTTP release date and nested genres."""
    genre_lists = build_genre_lists(genres, bridge).withColumnRenamed("movie_id", "id")
    return movies.join(genre_lists, "id", "left").select(
        "id",
        "title",
        "original_language",
        format_http_date(col("release_date")).alias("release_date"),
        "overview",
        "revenue",
        coalesce("genres", array().cast(GENRE_LIST_TYPE)).alias("genres"),
    )


def build_rating_page_documents(
    ratings: DataFrame, page_size: int = paging.MAX_PAGE_SIZE
) -> DataFrame:
    """Paginate all ratings in chronological order, returning one (``data``, ``pagination``) document per page."""
    record = struct(
        "user_id",
        "movie_id",
        "rating",
        format_iso_timestamp(col("rated_at")).alias("timestamp"),
    )
    return paging.build_page_documents(
        add_global_index(ratings, RATING_ORDER), record, page_size
    )


def export_movie_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the warehouse's movies as NDJSON in the API record format and return the written lines."""
    output_dir = new_scratch_path(spark, "movie-records")
    records = build_movie_records(
        *read_tables(spark, data_dir, "dim_genre", "dim_movie", "bridge_movie_genre")
    )
    write_ndjson(materialize(records, "movie-records"), output_dir)
    lines = NdjsonScan(spark, [output_dir], MOVIES.bronze_schema).lines()
    return lines.withColumn("record", from_json("value", MOVIES.bronze_schema)).select(
        "record.id",
        col("record.release_date").alias("release_text"),
        format_entries(col("record.genres")).alias("genres"),
        col("value").alias("record_json"),
    )


def export_rating_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ratings as ordered JSON pages of 2,000 and return each rating with its page offset and position."""
    output_dir = new_scratch_path(spark, "rating-pages")
    documents = build_rating_page_documents(read_table(spark, data_dir, "fact_rating"))
    write_ndjson(materialize(documents, "rating-pages"), output_dir)
    exported_pages = NdjsonScan(spark, [output_dir], documents.schema.toDDL()).records()
    pagination = col("pagination")
    return exported_pages.select(
        pagination, posexplode("data").alias("page_position", "record")
    ).select(
        "record.user_id",
        "record.movie_id",
        "record.rating",
        col("record.timestamp").cast("timestamp_ntz").alias("rated_at"),
        pagination["offset"].alias("page_offset"),
        "page_position",
        paging.next_offset(
            pagination["limit"], pagination["offset"], pagination["total"]
        ).alias("next_offset"),
    )
