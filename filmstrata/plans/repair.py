"""Repair the warehouse by merging duplicate movies stored under different ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    lit,
    sort_array,
)

from filmstrata.model import BRIDGE_MOVIE_GENRE, DIM_MOVIE, FACT_RATING, STAR_SCHEMA
from filmstrata.operators.constraints import Table
from filmstrata.operators.joins import lookup_join
from filmstrata.plans.gold import movie_overview
from filmstrata.plans.load import latest_ratings, open_warehouse
from filmstrata.plans.quality import find_duplicate_clusters
from filmstrata.session import run_concurrently, materialize, scratch_scope
from filmstrata.sources.tables import read_table
from filmstrata.sources.warehouse import Warehouse

MERGED_MOVIES = "merged_movies"
MERGED_MOVIES_SCHEMA = "movie_id bigint, survivor_id bigint"


def merge_movies(warehouse: Warehouse, clusters: DataFrame) -> None:
    """Merge the stored movies of each cluster, given as ``id`` and ``cluster_id``, into the one with the smallest id.

    Genres and ratings are reassigned to that survivor. Each user's latest rating is kept, with ties broken
    by the highest rating. The `MERGED_MOVIES` table maps every id ever merged to its current survivor.
    All changes are published in one commit, and only files with affected rows are rewritten.
    """
    store = warehouse.store
    base_commit = warehouse.store.head()
    with scratch_scope(warehouse.spark):
        members = materialize(
            clusters.join(warehouse.read(DIM_MOVIE, base_commit), "id", "left_semi"),
            "cluster-members",
        )
        survivors = members.groupBy("cluster_id").agg(
            F.min("id").alias("survivor_id"), count("*").alias("stored")
        )
        id_mapping = lookup_join(
            members, survivors.filter("stored > 1"), ["cluster_id"]
        )
        id_mapping = materialize(
            id_mapping.select(col("id").alias("movie_id"), "survivor_id"), "moves"
        )
        if id_mapping.isEmpty():
            return

        def stage_merged_table(table: Table) -> dict[str, list[str]]:
            target = warehouse.keyed(table)
            id_column = "id" if table is DIM_MOVIE else "movie_id"
            affected = lookup_join(
                target.located(base_commit),
                id_mapping.toDF(id_column, "survivor_id"),
                [id_column],
            )
            affected = materialize(affected, "affected-rows")
            remapped = affected.withColumn(id_column, col("survivor_id"))
            if table is DIM_MOVIE:
                remapped = affected.filter("id = survivor_id")
            elif table is FACT_RATING:
                remapped = latest_ratings(remapped)
            return target.stage(
                base_commit,
                target.record(target.replace(affected.drop("survivor_id"), remapped)),
            )

        staged = run_concurrently(
            warehouse.spark,
            stage_merged_table,
            [DIM_MOVIE, BRIDGE_MOVIE_GENRE, FACT_RATING],
        )
        previous_mapping = store.read(MERGED_MOVIES, MERGED_MOVIES_SCHEMA, base_commit)
        chained_mapping = lookup_join(
            previous_mapping,
            id_mapping.toDF("survivor_id", "later_id"),
            ["survivor_id"],
            "left",
        )
        updated_mapping = id_mapping.filter("movie_id != survivor_id").union(
            chained_mapping.select("movie_id", coalesce("later_id", "survivor_id"))
        )
        tables = {name: paths for entry in staged for name, paths in entry.items()}
        store.publish(
            base_commit,
            tables
            | {MERGED_MOVIES: [store.stage(MERGED_MOVIES, updated_mapping.distinct())]},
        )


def merge_duplicate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate movies and return each remaining movie with its genres and rating aggregates."""
    warehouse = open_warehouse(spark, data_dir)
    merge_movies(
        warehouse, find_duplicate_clusters(read_table(spark, data_dir, "bronze_movies"))
    )

    merge_counts = (
        warehouse.store.read(MERGED_MOVIES, MERGED_MOVIES_SCHEMA)
        .groupBy(col("survivor_id").alias("id"))
        .count()
    )
    bridge_by_movie = warehouse.read(BRIDGE_MOVIE_GENRE).groupBy(
        col("movie_id").alias("id")
    )
    genres = bridge_by_movie.agg(
        sort_array(collect_set("genre_id")).cast("array<string>").alias("genre_ids")
    )
    overview = (
        movie_overview(*warehouse.read_all(STAR_SCHEMA))
        .join(merge_counts, "id", "left")
        .join(genres, "id", "left")
    )
    return overview.select(
        "id",
        "title",
        coalesce("count", lit(0)).alias("merged_movies"),
        concat_ws(",", "genre_ids").alias("genre_ids"),
        "rating_count",
        "rating_sum",
        "last_rated_at",
    )
