"""Batch implementations of the API's read routes, evaluated over an entire request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, count, isnull, lit, when

from filmstrata.model import DIM_MOVIE, FACT_RATING
from filmstrata.operators import paging
from filmstrata.operators.frames import union_by_name
from filmstrata.operators.joins import lookup_join
from filmstrata.operators.ordering import add_global_index
from filmstrata.session import materialize
from filmstrata.sources.tables import read_tables

# Break timestamp ties with the key columns; otherwise adjacent pages could overlap or skip rows.
RATING_ORDER = ("rated_at", "user_id", "movie_id")


def parse_list_requests(request_log: DataFrame, *routes: str) -> DataFrame:
    """Return the distinct requests for the given routes, with parsed ``page_limit`` and ``page_offset`` columns."""
    return (
        request_log.filter(col("route").isin(*routes))
        .select(
            "request_id",
            "route",
            when(col("route") == "movie_ratings", col("movie_id")).alias("movie_id"),
            paging.page_limit(col("limit_arg")).alias("page_limit"),
            paging.page_offset(col("offset_arg")).alias("page_offset"),
        )
        .distinct()
    )


def page_envelopes(
    request_log: DataFrame, genres: DataFrame, movies: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return the pagination metadata (limit, offset, count, total and next offset) for each list request."""
    tables_by_route = {"genres": genres, "movies": movies, "ratings": ratings}
    route_totals = union_by_name(
        df.agg(lit(route).alias("route"), count("*").alias("route_total"))
        for route, df in tables_by_route.items()
    )
    movie_totals = ratings.groupBy("movie_id").agg(count("*").alias("movie_total"))

    collection_requests = parse_list_requests(request_log, *tables_by_route).join(
        broadcast(route_totals), "route"
    )
    movie_requests = lookup_join(
        parse_list_requests(request_log, "movie_ratings"),
        movie_totals,
        ["movie_id"],
        "left",
    )
    page_args = (
        col("page_limit"),
        col("page_offset"),
        coalesce("route_total", "movie_total", lit(0)),
    )
    return union_by_name([collection_requests, movie_requests]).select(
        "request_id",
        "page_limit",
        "page_offset",
        paging.page_count(*page_args).alias("page_count"),
        page_args[2].alias("total"),
        paging.next_offset(*page_args).alias("next_offset"),
    )


def catalog_pages(
    request_log: DataFrame, genres: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return the id and label of every record on each requested page of movies or genres, paginated by id."""
    catalog = union_by_name(
        df.select(lit(route).alias("route"), "id", col(label_column).alias("label"))
        for route, df, label_column in (
            ("genres", genres, "name"),
            ("movies", movies, "title"),
        )
    )
    pages = paging.serve_grouped_pages(
        parse_list_requests(request_log, "genres", "movies"), catalog, "route", ["id"]
    )
    return pages.select("request_id", "page_position", "id", "label")


def rating_pages(request_log: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the rows on each requested page of all ratings. The cost is independent of the offset."""
    requests = parse_list_requests(request_log, "ratings").drop("movie_id")
    pages = paging.serve_pages(requests, add_global_index(ratings, RATING_ORDER))
    return pages.select("request_id", "page_position", *FACT_RATING.columns)


def movie_rating_pages(request_log: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the rows on each requested page of a movie's ratings. Only ratings of requested movies are sorted."""
    requests = parse_list_requests(request_log, "movie_ratings")
    requested_movie_ids = materialize(
        requests.select("movie_id").distinct(), "requested-movies"
    )
    requested_ratings = lookup_join(
        ratings, requested_movie_ids, ["movie_id"], "left_semi"
    )
    pages = paging.serve_grouped_pages(
        requests, requested_ratings, "movie_id", ["rated_at", "user_id"]
    )
    return pages.select("request_id", "page_position", *FACT_RATING.columns)


def movie_lookups(request_log: DataFrame, movies: DataFrame) -> DataFrame:
    """Join each single-movie request to its movie, with HTTP status 200 if found and 404 otherwise."""
    requests = (
        request_log.filter(col("route") == "movie")
        .select("request_id", "movie_id")
        .distinct()
    )
    joined = lookup_join(
        requests, movies.withColumn("movie_id", col("id")), ["movie_id"], "left"
    )
    status = when(isnull("id"), 404).otherwise(200).alias("http_status")
    return joined.select("request_id", "movie_id", status, *DIM_MOVIE.value_columns)


def serve_page_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pagination metadata for all logged list requests."""
    return page_envelopes(
        *read_tables(
            spark, data_dir, "api_requests", "dim_genre", "dim_movie", "fact_rating"
        )
    )


def serve_catalog_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all logged requests for a page of movies or genres."""
    return catalog_pages(
        *read_tables(spark, data_dir, "api_requests", "dim_genre", "dim_movie")
    )


def serve_rating_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all logged requests for a page of the time-ordered ratings."""
    return rating_pages(*read_tables(spark, data_dir, "api_requests", "fact_rating"))


def serve_movie_rating_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all logged requests for a page of one movie's ratings."""
    return movie_rating_pages(
        *read_tables(spark, data_dir, "api_requests", "fact_rating")
    )


def serve_movie_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all logged single-movie requests, returning the movie or a 404 status."""
    return movie_lookups(*read_tables(spark, data_dir, "api_requests", "dim_movie"))
