"""Approximate aggregations using mergeable sketches. Rows are scanned once and only the sketches are shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
    year,
)

from filmstrata.functions.lists import array_literal
from filmstrata.operators.joins import lookup_join
from filmstrata.session import materialize, new_scratch_path, session_settings
from filmstrata.sources.files import write_table
from filmstrata.sources.tables import read_table, read_tables

PERCENTILES = (25, 50, 75, 90, 99)

# Sketch sizes and their error bounds.
_HLL_LOG_SIZE = 14  # 0.8% standard error in 16 KB
_THETA_LOG_SIZE = 15  # 0.6% standard error in 256 KB
_KLL_SIZE = 2000  # 0.2% rank error at 99% confidence
_MAX_TRACKED_MOVIES = 4096  # count error below 0.1% of total rows

# Spark falls back to sort-based aggregation above 128 groups per task; many more of these sketches fit in memory.
_SKETCH_AGG_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": 4096
}


def write_audience_sketches(
    bridge: DataFrame, ratings: DataFrame, output_dir: str
) -> DataFrame:
    """Write the exact rating count and a HyperLogLog sketch of user IDs per genre and year."""
    yearly_ratings = ratings.select(
        "user_id", "movie_id", year(col("rated_at").cast("date")).alias("rating_year")
    )
    sketches = (
        lookup_join(yearly_ratings, bridge, ["movie_id"])
        .groupBy("genre_id", "rating_year")
        .agg(
            count("*").alias("rating_count"),
            hll_sketch_agg("user_id", _HLL_LOG_SIZE).alias("users"),
        )
    )
    with session_settings(ratings.sparkSession, _SKETCH_AGG_SETTINGS):
        return write_table(sketches, output_dir)


def estimate_audience_sizes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per genre and year, with an "ALL" rollup across years, using only stored sketches."""
    periods = explode(array(col("rating_year").cast("string"), lit("ALL")))
    return (
        sketches.withColumn("rating_year", periods)
        .groupBy("genre_id", "rating_year")
        .agg(
            F.sum("rating_count").alias("rating_count"),
            hll_sketch_estimate(hll_union_agg("users")).alias("user_estimate"),
        )
    )


def estimate_revenue_quantiles(
    movies: DataFrame, bridge: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of positive revenues per genre. A bigint KLL sketch avoids the precision loss of doubles."""
    revenues = movies.filter("revenue > 0").select(
        col("id").alias("movie_id"), "revenue"
    )
    ranks = lit([percentile / 100 for percentile in percentiles])
    estimates = kll_sketch_get_quantile_bigint(
        kll_sketch_agg_bigint("revenue", _KLL_SIZE), ranks
    )
    per_genre = (
        bridge.join(revenues, "movie_id")
        .groupBy("genre_id")
        .agg(count("*").alias("movie_count"), estimates.alias("revenue_estimate"))
    )
    by_percentile = inline(
        arrays_zip(lit(list(percentiles)).alias("percentile"), "revenue_estimate")
    )
    return per_genre.select("genre_id", "movie_count", by_percentile).select(
        "genre_id", "percentile", "movie_count", "revenue_estimate"
    )


def find_hot_movies(ratings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find each run's heavy hitters: all movies with at least ``min_share`` of its ratings, none below half that."""
    threshold = 0.75 * min_share
    top_k = call_function(
        "approx_top_k",
        col("movie_id"),
        lit(int(2 / min_share)),
        lit(_MAX_TRACKED_MOVIES),
    )
    per_run = (
        ratings.filter(isnotnull("movie_id"))
        .groupBy("run_id")
        .agg(count("*").alias("run_rows"), top_k.alias("frequent"))
    )
    return (
        per_run.select(
            "run_id", "run_rows", inline("frequent").alias("movie_id", "count_estimate")
        )
        .filter(col("count_estimate") >= threshold * col("run_rows"))
        .select("run_id", "movie_id", "run_rows", "count_estimate")
    )


def estimate_run_overlap(ratings: DataFrame) -> DataFrame:
    """Estimate the Jaccard similarity of (user, movie) keys for each pair of runs, using one theta sketch per run."""
    key_sketch = theta_sketch_agg(xxhash64("user_id", "movie_id"), _THETA_LOG_SIZE)
    per_run = (
        ratings.dropna(subset=["user_id", "movie_id"])
        .groupBy("run_id")
        .agg(key_sketch.alias("sketch"))
    )
    sketches = materialize(per_run, "run-sketches")
    run_ids = array_literal(
        [run_id for (run_id,) in sketches.select("run_id").collect()], "string"
    )

    later_runs = F.filter(run_ids, lambda run_id: run_id > col("run_a"))
    pairs = (
        sketches.toDF("run_a", "a")
        .withColumn("run_b", explode(later_runs))
        .join(sketches.toDF("run_b", "b"), "run_b")
    )
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    union_size = theta_sketch_estimate(theta_union("a", "b", _THETA_LOG_SIZE + 2))
    return pairs.select(
        "run_a",
        "run_b",
        theta_sketch_estimate("a").alias("keys_a"),
        theta_sketch_estimate("b").alias("keys_b"),
        least(intersection_size / union_size, lit(1.0)).alias("overlap"),
    )


def approx_audience_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per genre and year from compact stored sketches that can be merged across years."""
    tables = read_tables(spark, data_dir, "bridge_movie_genre", "fact_rating")
    return estimate_audience_sizes(
        write_audience_sketches(*tables, new_scratch_path(spark, "audience-sketches"))
    )


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue percentiles per genre for the dashboard."""
    return estimate_revenue_quantiles(
        *read_tables(spark, data_dir, "dim_movie", "bridge_movie_genre")
    )


def approx_hot_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently rated movies in each run, with estimated counts."""
    return find_hot_movies(read_table(spark, data_dir, "bronze_ratings"))


def approx_run_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rating key overlap for each pair of runs, as a cheap check for truncated snapshots."""
    return estimate_run_overlap(read_table(spark, data_dir, "bronze_ratings"))
