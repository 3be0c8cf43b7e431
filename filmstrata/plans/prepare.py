"""Build the service's movies, genres and ratings source tables from the raw CSV exports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    forall,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from filmstrata.functions.json_values import (
    allow_duplicate_keys,
    as_variant_array,
    as_object_map,
    as_strict_integer,
    as_string,
    bind,
    parse_quoted_document,
)
from filmstrata.functions.lists import format_entries
from filmstrata.functions.text import (
    nan_to_null,
    parse_double,
    parse_int64,
    parse_iso_date,
)
from filmstrata.model import GENRE_LIST_TYPE
from filmstrata.operators.ordering import add_global_index
from filmstrata.session import (
    run_concurrently,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from filmstrata.sources.csv_export import (
    CsvColumn,
    CsvLayout,
    parse_records,
    read_records,
)
from filmstrata.sources.files import write_table
from filmstrata.sources.store import TableStore
from filmstrata.sources.tables import read_table

BUILT = "built"
SKIPPED = "skipped"

SOURCE_SCHEMAS = {
    "movies": (
        f"id bigint, original_title string, original_language string, genres {GENRE_LIST_TYPE}, "
        "overview string, release_date date, revenue bigint, line_no bigint"
    ),
    "genres": "id bigint, name string",
    "ratings": "user_id bigint, movie_id bigint, rating double, epoch_time bigint",
}


def parse_genre_list(text: Column) -> Column:
    """Text such as ``[{'id': 7, 'name': "Sailor's Yarn"}]`` as a list of (id, name); null if any part is amiss."""

    def parse_genre(element: Column) -> Column:
        fields = as_object_map(element)
        return struct(
            as_strict_integer(fields["id"]).alias("id"),
            as_string(fields["name"]).alias("name"),
        )

    def null_if_incomplete(genres: Column) -> Column:
        return when(
            forall(
                genres,
                lambda genre: genre["id"].isNotNull() & genre["name"].isNotNull(),
            ),
            genres,
        )

    return bind(
        transform(as_variant_array(parse_quoted_document(text)), parse_genre),
        null_if_incomplete,
    )


# Column layouts of the two exports, in their default order.
MOVIE_EXPORT = CsvLayout(
    (
        CsvColumn("budget"),
        CsvColumn("genres", "genres", parse_genre_list),
        CsvColumn("id", "id", parse_int64),
        CsvColumn("original_language", "original_language"),
        CsvColumn("original_title", "original_title"),
        CsvColumn("overview", "overview"),
        CsvColumn("release_date", "release_date", parse_iso_date),
        CsvColumn("revenue", "revenue", parse_int64),
        CsvColumn("runtime"),
    ),
    multiline=True,
)
RATING_EXPORT = CsvLayout(
    (
        CsvColumn("userId", "user_id", parse_int64),
        CsvColumn("movieId", "movie_id", parse_int64),
        CsvColumn("rating", "rating", parse_double),
        CsvColumn("timestamp", "epoch_time", parse_int64),
    )
)


def parse_movies(lines: DataFrame) -> DataFrame:
    """Parse metadata export lines into typed columns, setting ``reason`` on lines that fail to parse."""
    allow_duplicate_keys(lines.sparkSession)
    return parse_records(lines, MOVIE_EXPORT)


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse ratings export lines into typed columns, setting ``reason`` on lines that fail to parse."""
    return parse_records(lines, RATING_EXPORT)


def select_valid_movies(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed movies, keeping duplicate rows and ids."""
    return parsed.filter(isnull("reason")).drop("reason", "csv_line")


def select_valid_ratings(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the successfully parsed ratings, converting NaN ratings to null and keeping duplicates."""
    rating = nan_to_null(col("rating")).alias("rating")
    return parsed.filter(isnull("reason")).select(
        "user_id", "movie_id", rating, "epoch_time", *extra_columns
    )


def extract_distinct_genres(movies: DataFrame) -> DataFrame:
    """Return the distinct (id, name) pairs in the movies' genre arrays."""
    return movies.select(inline("genres")).distinct()


def rejected_lines(
    parsed_movies: DataFrame, parsed_ratings: DataFrame, origin_column: str
) -> DataFrame:
    """Return the raw rejected lines of both exports, with ``origin_column`` and the rejection reason."""

    def select_rejected(dataset: str, df: DataFrame) -> DataFrame:
        return df.filter(isnotnull("reason")).select(
            lit(dataset).alias("dataset"), origin_column, "reason", "csv_line"
        )

    return select_rejected("movies", parsed_movies).unionByName(
        select_rejected("ratings", parsed_ratings)
    )


def is_ready(source: TableStore) -> bool:
    """Return whether all three source tables exist and the movies table is non-empty."""
    head = source.head()
    return (
        SOURCE_SCHEMAS.keys() <= head.tables.keys()
        and not source.read("movies", "id bigint", head).isEmpty()
    )


def read_exports(
    spark: SparkSession,
    movies_path: str,
    ratings_path: str,
    extra_columns: Sequence[CsvColumn] = (),
) -> list[DataFrame]:
    """Parse both exports' CSV files into scratch tables. ``extra_columns`` are additional required columns."""
    allow_duplicate_keys(spark)

    def parse_export(export: tuple[str, CsvLayout]) -> DataFrame:
        path, layout = export
        layout = replace(layout, columns=(*layout.columns, *extra_columns))
        return materialize(
            parse_records(read_records(spark, path, layout), layout), "parsed-lines"
        )

    return run_concurrently(
        spark,
        parse_export,
        [(movies_path, MOVIE_EXPORT), (ratings_path, RATING_EXPORT)],
    )


def import_exports(
    store: TableStore,
    movies_path: str,
    ratings_path: str,
    extra_columns: Sequence[CsvColumn] = (),
) -> dict[str, DataFrame]:
    """Publish the CSV files in both directories as ``staged_movies``, ``staged_ratings`` and ``rejected_lines``.

    Columns are resolved from each file's own header, and duplicate rows are kept. Nothing is published
    if any file is missing a required column.
    """
    base_commit = store.head()
    with scratch_scope(store.spark):
        movies, ratings = read_exports(
            store.spark, movies_path, ratings_path, extra_columns
        )
        tables = {
            "staged_movies": select_valid_movies(movies).drop("source_file", "place"),
            "staged_ratings": select_valid_ratings(
                ratings, *(column.stored_as for column in extra_columns)
            ),
            "rejected_lines": rejected_lines(movies, ratings, "source_file"),
        }
        commit = store.publish(
            base_commit, {name: [store.stage(name, df)] for name, df in tables.items()}
        )
    return {
        name: store.read(name, df.schema.toDDL(), commit) for name, df in tables.items()
    }


def prepare_source(
    spark: SparkSession, movies_path: str, ratings_path: str, location: str
) -> str:
    """Build the source tables at ``location`` from the CSV files, unless they are ready.

    The tables and ``rejected_lines`` are published in one commit, replacing any output of an interrupted
    run. Movies get a ``line_no`` ordered by file name and line. Returns `BUILT` or `SKIPPED`.
    """
    source = TableStore(spark, location)
    if is_ready(source):
        return SKIPPED
    base_commit = source.head()
    with scratch_scope(spark):
        parsed_movies, parsed_ratings = read_exports(spark, movies_path, ratings_path)
        indexed_movies = add_global_index(
            select_valid_movies(parsed_movies), ["source_file", "place"]
        ).rows
        tables = {
            "movies": indexed_movies.withColumnRenamed("position", "line_no").drop(
                "place"
            ),
            "genres": extract_distinct_genres(select_valid_movies(parsed_movies)),
            "ratings": select_valid_ratings(parsed_ratings).distinct(),
            "rejected_lines": rejected_lines(
                parsed_movies, parsed_ratings, "source_file"
            ),
        }
        source.publish(
            base_commit, {name: [source.stage(name, df)] for name, df in tables.items()}
        )
    return BUILT


def _read_parsed_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_movies(read_table(spark, data_dir, "movie_csv"))


def _read_parsed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_ratings(read_table(spark, data_dir, "rating_csv"))


def prepare_source_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the source movies table from the metadata export and return it with genres formatted as strings."""
    movies = write_table(
        select_valid_movies(_read_parsed_movies(spark, data_dir)),
        new_scratch_path(spark, "source-movies"),
    )
    genres = format_entries(col("genres")).alias("genres")
    return movies.select(
        "line_no",
        "id",
        "original_title",
        "original_language",
        genres,
        "overview",
        "release_date",
        "revenue",
    )


def prepare_source_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the source genres table from the genre arrays nested in the metadata export."""
    genres = extract_distinct_genres(
        select_valid_movies(_read_parsed_movies(spark, data_dir))
    )
    return write_table(genres, new_scratch_path(spark, "source-genres"))


def prepare_source_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the source ratings table from the ratings export, with columns cast and renamed and rows deduplicated."""
    ratings = select_valid_ratings(_read_parsed_ratings(spark, data_dir)).distinct()
    return write_table(ratings, new_scratch_path(spark, "source-ratings"))


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every rejected export line with its reason, so that none is dropped silently."""
    rejected = rejected_lines(
        _read_parsed_movies(spark, data_dir),
        _read_parsed_ratings(spark, data_dir),
        "line_no",
    )
    return write_table(
        rejected, f"{new_scratch_path(spark, 'source')}/quarantine/rejected_lines"
    )
