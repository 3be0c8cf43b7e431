"""Audience segmentation: k-means clustering on each genre's share of a user's ratings."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    count_if,
    lit,
    sqrt,
    zip_with,
)

from filmstrata.functions.lists import array_literal
from filmstrata.operators.joins import lookup_join
from filmstrata.session import materialize
from filmstrata.sources.files import create_empty_table
from filmstrata.sources.tables import read_tables

SEGMENTS = 8


def build_taste_profiles(movie_genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Build a ``profile`` of genre shares, ordered by genre id, for each user who rated a movie with a genre."""
    genre_ids = sorted(
        genre_id for (genre_id,) in movie_genres.select("genre_id").distinct().collect()
    )
    rated_genres = lookup_join(
        ratings.select("user_id", "movie_id"), movie_genres, ["movie_id"]
    )
    shares = [
        count_if(col("genre_id") == genre_id) / count("*") for genre_id in genre_ids
    ]
    return rated_genres.groupBy("user_id").agg(
        array(*shares).cast("array<double>").alias("profile")
    )


def cluster_profiles(
    profiles: DataFrame, num_segments: int = SEGMENTS, seed: int = 0
) -> DataFrame:
    """Assign each user a ``segment`` and compute the Euclidean ``distance`` from their profile to its centroid."""
    features = materialize(profiles, "profiles").withColumn(
        "features", array_to_vector("profile")
    )
    if features.isEmpty():
        return create_empty_table(
            profiles.sparkSession, "user_id bigint, segment int, distance double"
        )
    k_means = KMeans(
        k=num_segments, seed=seed, maxIter=20, tol=0.005, predictionCol="segment"
    )
    assigned = k_means.fit(features).transform(features)

    # Recompute the centroids: the model's cluster centres lag its final assignment by one iteration.
    means = dict(
        assigned.groupBy("segment").agg(Summarizer.mean(col("features"))).collect()
    )
    centroids = [
        means[segment].toArray().tolist() if segment in means else None
        for segment in range(num_segments)
    ]
    centroid = array_literal(centroids, "array<double>")[col("segment")]
    squared_diffs = zip_with(
        "profile", centroid, lambda share, mean: (share - mean) * (share - mean)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return assigned.select("user_id", "segment", distance.alias("distance"))


def segment_users_by_taste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into eight segments based on the genres they rate."""
    return cluster_profiles(
        build_taste_profiles(
            *read_tables(spark, data_dir, "bridge_movie_genre", "fact_rating")
        )
    )
