"""Data quality reports: constraint violations that would fail a load, and reconciliation between stages."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnull,
    length,
    lit,
    struct,
    when,
)

from filmstrata.functions.lists import array_literal, format_key
from filmstrata.functions.text import fold_title, parse_iso_date
from filmstrata.model import (
    COLLECTIONS,
    DIM_GENRE,
    DIM_MOVIE,
    FACT_RATING,
    GENRES,
    MOVIES,
    RATINGS,
    STAR_SCHEMA,
    Collection,
)
from filmstrata.operators.components import connected_components
from filmstrata.operators.constraints import (
    Table,
    audit_tables,
    count_rule_violations,
    find_duplicate_keys,
    find_duplicate_values,
)
from filmstrata.operators.frames import union_by_name
from filmstrata.operators.joins import (
    estimate_memory_bytes,
    lookup_join,
    find_missing_keys,
)
from filmstrata.plans.clean import build_silver_table, build_movie_genre_bridge
from filmstrata.plans.prepare import parse_ratings, select_valid_ratings
from filmstrata.session import TASK_BYTES, run_with_bounded_tasks, materialize
from filmstrata.sources.runs import read_snapshots
from filmstrata.sources.tables import read_table, read_tables

TARGET_TABLE_BY_COLLECTION = {
    GENRES: DIM_GENRE,
    MOVIES: DIM_MOVIE,
    RATINGS: FACT_RATING,
}

# The export stores ratings as floats, so smaller differences are treated as equal.
RATING_TOLERANCE = 0.000001

BronzeTables = Mapping[Collection, DataFrame]

_RUN_AND_DATASET = ("run_id", "dataset")


def _run_check_per_dataset(
    bronze: BronzeTables, check: Callable[[DataFrame, Table], DataFrame]
) -> DataFrame:
    """Tag each collection with ``dataset``, run ``check`` against its target table and union the results."""
    return union_by_name(
        check(
            df.withColumn("dataset", lit(collection.name)),
            TARGET_TABLE_BY_COLLECTION[collection],
        )
        for collection, df in bronze.items()
    )


def count_row_constraint_violations(bronze: BronzeTables) -> DataFrame:
    """Count checked rows and violations per run, dataset and row-level constraint of the target table."""
    return _run_check_per_dataset(
        bronze, lambda df, table: count_rule_violations(df, table, _RUN_AND_DATASET)
    )


def find_duplicate_primary_keys(bronze: BronzeTables) -> DataFrame:
    """Find duplicate keys within each run. ``version_count`` is 1 for exact duplicates and higher for conflicts."""

    def find_duplicates(df: DataFrame, table: Table) -> DataFrame:
        key_columns = [*_RUN_AND_DATASET, *table.key]
        value_columns = [
            name for name in df.columns if name not in (*key_columns, "seq", "file_no")
        ]
        return find_duplicate_keys(df, key_columns, value_columns).withColumn(
            "row_key", format_key(table.key)
        )

    return _run_check_per_dataset(bronze, find_duplicates).select(
        "dataset", "run_id", "row_key", "row_count", "version_count"
    )


def find_unique_violations(stored: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Find movies that would share a title and release date if each snapshot alone were merged into ``stored``.

    To avoid replicating the stored table per snapshot, only rows whose title and release date appear
    under more than one id across all inputs are checked against each snapshot. No other rows can conflict.
    """
    (unique_columns,) = DIM_MOVIE.unique
    stored = stored.select("id", *unique_columns)
    batches = materialize(
        snapshots.select("snapshot_date", "id", *unique_columns), "movie-batches"
    )
    grouped = (
        union_by_name([stored, batches])
        .dropna(subset=list(unique_columns))
        .groupBy(*unique_columns)
    )
    shared_keys = materialize(
        grouped.agg((F.min("id") != F.max("id")).alias("shared")).filter("shared"),
        "contested",
    )

    snapshot_dates = [
        day for (day,) in batches.select("snapshot_date").distinct().collect()
    ]
    retained = (
        lookup_join(stored, shared_keys, unique_columns, "left_semi")
        .withColumn("snapshot_date", explode(array_literal(snapshot_dates, "date")))
        .join(batches, ["snapshot_date", "id"], "left_anti")
    )
    incoming = lookup_join(batches, shared_keys, unique_columns, "left_semi")
    merged = materialize(
        union_by_name(
            [
                retained.withColumn("origin", lit("stored")),
                incoming.withColumn("origin", lit("batch")),
            ]
        ),
        "contested-movies",
    )
    group_columns = ["snapshot_date", *unique_columns]
    violations = lookup_join(
        merged, find_duplicate_values(merged, group_columns), group_columns
    )
    return violations.select(
        "snapshot_date", "id", *unique_columns, "origin", "group_size"
    )


def find_missing_parent_keys(
    bronze: BronzeTables, stored_genres: DataFrame, stored_movies: DataFrame
) -> DataFrame:
    """Find movie and genre ids referenced by a run but missing from both that run and the warehouse."""

    def find_missing(
        relation: str,
        children: DataFrame,
        fk_column: str,
        incoming: DataFrame,
        stored: DataFrame,
    ) -> DataFrame:
        references = children.select("run_id", col(fk_column).alias("id"))
        missing = find_missing_keys(references, incoming, ["run_id", "id"]).join(
            stored.select("id"), "id", "left_anti"
        )
        return missing.select(
            "run_id",
            lit(relation).alias("relation"),
            col("id").alias("missing_id"),
            "child_rows",
        )

    return find_missing(
        "rating_movie", bronze[RATINGS], "movie_id", bronze[MOVIES], stored_movies
    ).unionByName(
        find_missing(
            "movie_genre",
            build_movie_genre_bridge(bronze[MOVIES], "run_id"),
            "genre_id",
            bronze[GENRES],
            stored_genres,
        )
    )


def profile_columns(bronze: BronzeTables, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Compute row, null and exact distinct counts and the maximum string length per run, dataset and scalar column.

    Each column is aggregated separately, in tasks limited to about ``task_bytes`` even if all values are distinct.
    """

    def profile_column(df: DataFrame, column: str, is_string: bool) -> DataFrame:
        value_counts = df.groupBy(*_RUN_AND_DATASET, column).agg(
            count("*").alias("_copies")
        )
        return value_counts.groupBy(*_RUN_AND_DATASET).agg(
            lit(column).alias("column_name"),
            F.sum("_copies").alias("row_count"),
            F.sum(when(isnull(column), col("_copies")).otherwise(0)).alias(
                "null_count"
            ),
            count(column).alias("distinct_count"),
            (F.max(length(column)) if is_string else lit(None).cast("int")).alias(
                "max_length"
            ),
        )

    def profile_dataset(df: DataFrame, table: Table) -> DataFrame:
        is_string_by_column = {
            name: dtype == "string"
            for name, dtype in df.dtypes
            if name in table.columns
        }
        estimated_bytes = estimate_memory_bytes(
            df.select("run_id", *is_string_by_column)
        )
        profiles = [profile_column(df, *item) for item in is_string_by_column.items()]
        return run_with_bounded_tasks(
            df.sparkSession,
            lambda: union_by_name(profiles),
            estimated_bytes,
            task_bytes,
        )

    return _run_check_per_dataset(bronze, profile_dataset)


def reconcile_ratings(source: DataFrame, facts: DataFrame) -> DataFrame:
    """Count matching, differing and unmatched ratings per movie, using each user's latest source rating."""
    exported = source.dropna().select(
        *FACT_RATING.key, struct("epoch_time", "rating").alias("exported")
    )
    loaded = facts.select(
        *FACT_RATING.key, col("rating").cast("double").alias("loaded")
    )
    grouped = union_by_name([exported, loaded]).groupBy(*FACT_RATING.key)
    rating_pairs = grouped.agg(
        F.max("exported")["rating"].alias("exported"), F.max("loaded").alias("loaded")
    )
    is_match = F.abs(col("exported") - col("loaded")) < RATING_TOLERANCE
    return rating_pairs.groupBy("movie_id").agg(
        count_if(is_match).alias("matching"),
        count_if(~is_match).alias("differing"),
        count_if(isnull("loaded")).alias("only_source"),
        count_if(isnull("exported")).alias("only_warehouse"),
    )


def find_duplicate_clusters(movies: DataFrame) -> DataFrame:
    """Cluster movie ids that are transitively connected by a matching normalized title and release date.

    Each id is linked only to the smallest id with the same title and date, so a group of n ids needs n edges.
    """
    match_keys = {
        "title": fold_title(col("title")),
        "release_date": parse_iso_date(col("release_date")),
    }
    normalized = movies.withColumns(match_keys).filter(
        "title != '' and release_date is not null"
    )
    movie_keys = materialize(
        normalized.select("id", *match_keys).distinct(), "sightings"
    )
    groups = (
        movie_keys.groupBy(*match_keys)
        .agg(F.min("id").alias("anchor"), count("*").alias("ids"))
        .filter("ids > 1")
    )
    edges = lookup_join(movie_keys, groups, list(match_keys)).select("id", "anchor")
    members = connected_components(edges).toDF("id", "cluster_id")
    cluster_sizes = members.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    return lookup_join(members, cluster_sizes, ["cluster_id"]).select(
        "id", "cluster_id", "cluster_size"
    )


def _read_bronze_tables(spark: SparkSession, data_dir: str) -> BronzeTables:
    return {
        collection: read_table(spark, data_dir, f"bronze_{collection.name}")
        for collection in COLLECTIONS
    }


def check_row_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the warehouse's not-null, length and range constraints in each bronze run."""
    return count_row_constraint_violations(_read_bronze_tables(spark, data_dir))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys within each run, distinguishing exact duplicates from conflicting versions."""
    return find_duplicate_primary_keys(_read_bronze_tables(spark, data_dir))


def check_unique_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies that would violate the unique constraint on title and release date if a snapshot were loaded."""
    snapshots = build_silver_table(
        spark, data_dir, DIM_MOVIE, read_snapshots(spark, data_dir)
    )
    return find_unique_violations(read_table(spark, data_dir, "dim_movie"), snapshots)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies and genres referenced by a run but missing from both that run and the warehouse."""
    return find_missing_parent_keys(
        _read_bronze_tables(spark, data_dir),
        *read_tables(spark, data_dir, "dim_genre", "dim_movie"),
    )


def check_stored_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows that violate each constraint, to validate tables written by other tools before use."""
    return audit_tables(
        {table: read_table(spark, data_dir, table.name) for table in STAR_SCHEMA}
    )


def check_external_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each constraint in an external warehouse that shares our bridge table."""
    table_names = {
        table: f"external_{table.name}" if table.value_columns else table.name
        for table in STAR_SCHEMA
    }
    return audit_tables(
        {
            table: read_table(spark, data_dir, name)
            for table, name in table_names.items()
        }
    )


def profile_bronze_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the scalar columns of each bronze run to detect data loss or drift."""
    return profile_columns(_read_bronze_tables(spark, data_dir))


def reconcile_source_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ratings export with the warehouse fact table, per movie."""
    source = select_valid_ratings(
        parse_ratings(read_table(spark, data_dir, "rating_csv"))
    )
    return reconcile_ratings(source, read_table(spark, data_dir, "fact_rating"))


def duplicate_movie_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ids that refer to the same movie, including title variants and corrections across runs."""
    return find_duplicate_clusters(read_table(spark, data_dir, "bronze_movies"))
