"""Item-to-item movie similarity and per-user movie recommendations."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    inline,
    least,
    lit,
    sequence,
    struct,
)

from filmstrata.learning.holdout import split_ratings
from filmstrata.operators.frames import top_per_key, union_by_name
from filmstrata.operators.joins import lookup_join
from filmstrata.operators.ordering import IndexedTable, add_global_index
from filmstrata.operators.overlap import top_k_similar_items
from filmstrata.session import TASK_BYTES, run_with_bounded_tasks, materialize
from filmstrata.sources.tables import read_table

TOP_K = 10

# Pseudo-count added to each movie's total co-occurrences, to downweight evidence from rarely rated movies.
_DAMPING = 20
_POPULARITY_WEIGHT = 0.3
# Evidence is summed as fixed-point integers in this unit, so summation order cannot affect the rankings.
_EVIDENCE_UNIT = 1e-9
# Very active users need much of the popularity ranking, so its positions are generated in chunks of this size.
_POPULARITY_RANK_STEP = 4096
# Size of a hash table entry for a (movie, movie) or (user, candidate) pair.
_PAIR_BYTES = 100


class CooccurrenceModel(NamedTuple):
    """Hyperparameters for the co-occurrence recommender.

    Two movies co-occur when a user rates them within ``reach`` ratings of each other, regardless of
    history length. A movie's neighbours are the top ``per_movie`` movies by co-occurrence count, with
    a minimum count of ``min_meetings``. Cost grows linearly with ``reach`` and ``per_movie``. Lowering
    ``min_meetings`` makes recommendations more diverse but admits spurious co-occurrences.
    """

    reach: int = 5
    per_movie: int = 10
    min_meetings: int = 2


def similar_by_audience(
    ratings_df: DataFrame, k: int = TOP_K, min_shared_users: int = 2
) -> DataFrame:
    """Return each movie's top ``k`` movies by Jaccard similarity of their user sets. No users are excluded."""
    interactions_df = ratings_df.select(
        col("movie_id").alias("item"), col("user_id").alias("user")
    )
    similar_df = top_k_similar_items(interactions_df, k, min_shared_users)
    return similar_df.toDF(
        "movie_id", "place", "other_movie_id", "shared_users", "similarity"
    )


def recommend(
    ratings_df: DataFrame,
    k: int = TOP_K,
    model: CooccurrenceModel = CooccurrenceModel(),
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Return the top ``k`` unrated movies for each user, or fewer only if not enough unrated movies remain.

    A movie's score is based on its co-occurrence with the user's rated movies, plus a small popularity
    term. The most popular movies are candidates for every user, to backfill short lists. Each rating
    generates a bounded number of neighbours and candidates, so cost is linear in the number of ratings.
    Each task holds about ``task_bytes`` of those pairs; the task size does not affect the results.
    """
    rating_count, user_count = ratings_df.agg(
        count("*"), approx_count_distinct("user_id")
    ).first()
    pair_count = max(
        rating_count * 2 * model.reach,
        rating_count * (model.per_movie + 2) + user_count * k,
    )
    estimated_bytes = pair_count * _PAIR_BYTES
    return run_with_bounded_tasks(
        ratings_df.sparkSession,
        lambda: _build_recommendations(ratings_df, rating_count, k, model),
        estimated_bytes,
        task_bytes,
    )


def _build_recommendations(
    ratings_df: DataFrame, rating_count: int, k: int, model: CooccurrenceModel
) -> DataFrame:
    users_df = materialize(
        ratings_df.groupBy("user_id").agg(count("*").alias("degree")), "user-degrees"
    )
    history_df = lookup_join(
        ratings_df.select("user_id", "movie_id"), users_df, ["user_id"]
    )
    # Each rating fans out into many candidates. Range partitions stay balanced regardless of file layout or user skew.
    history_df = materialize(
        history_df.repartitionByRange("user_id", "movie_id"), "histories"
    )
    popularity_df = ratings_df.groupBy("movie_id").agg(
        (count("*") / max(rating_count, 1)).alias("popularity")
    )
    popularity_ranking = add_global_index(
        popularity_df, [desc("popularity"), "movie_id"]
    )

    seed_movies_df = history_df.select(
        "user_id", "degree", col("movie_id").alias("source_id")
    )
    candidate_dfs = [
        lookup_join(
            seed_movies_df,
            _top_cooccurring_movies(ratings_df, popularity_ranking, model),
            ["source_id"],
        ),
        _popular_candidates(users_df, popularity_ranking, k),
        ratings_df.select("user_id", "movie_id", lit(True).alias("rated")),
    ]
    evidence = coalesce(F.sum("evidence"), lit(0)) * _EVIDENCE_UNIT / F.max("degree")
    unrated_df = (
        union_by_name(candidate_dfs)
        .groupBy("user_id", "movie_id")
        .agg(
            (evidence + _POPULARITY_WEIGHT * F.max("popularity")).alias("score"),
            count("rated").alias("rated"),
        )
        .filter("rated = 0")
    )
    top_k_df = top_per_key(unrated_df, ["user_id"], [desc("score"), "movie_id"], k)
    return top_k_df.select("user_id", "place", "movie_id")


def count_cooccurrences(
    ratings_df: DataFrame, window_size: int, bucket_size: int = 4096
) -> DataFrame:
    """Count how often a user rates ``movie_id`` within ``window_size`` ratings of ``source_id``, for each pair.

    Ratings are sorted globally by user and time, then split into buckets that each include the preceding
    ``window_size`` ratings. No task needs a user's full history, and ``bucket_size`` does not affect the counts.
    """
    position = col("position")
    indexed = add_global_index(
        ratings_df.select("user_id", "rated_at", "movie_id"),
        ["user_id", "rated_at", "movie_id"],
    )
    primary_bucket = floor(position / bucket_size)
    last_bucket = floor((position + window_size) / bucket_size)
    lookback_window = (
        Window.partitionBy("basket").orderBy("position").rowsBetween(-window_size, -1)
    )
    pair = struct(col("movie_id").alias("source_id"), col("earlier.movie_id"))
    reversed_pair = struct(col("earlier.movie_id").alias("source_id"), col("movie_id"))
    return (
        indexed.rows.withColumn(
            "basket", explode(sequence(primary_bucket, last_bucket))
        )
        .withColumn(
            "nearby", collect_list(struct("user_id", "movie_id")).over(lookback_window)
        )
        .filter(col("basket") == primary_bucket)
        .select("user_id", "movie_id", explode("nearby").alias("earlier"))
        .filter("earlier.user_id = user_id and earlier.movie_id != movie_id")
        .select(inline(array(pair, reversed_pair)))
        .groupBy("source_id", "movie_id")
        .agg(count("*").alias("meetings"))
    )


def _top_cooccurring_movies(
    ratings_df: DataFrame, popularity_ranking: IndexedTable, model: CooccurrenceModel
) -> DataFrame:
    """Return the most frequently co-occurring movies for each ``source_id``, with their ``evidence`` weights."""
    cooccurrences_df = materialize(
        count_cooccurrences(ratings_df, model.reach), "meetings"
    )
    totals_df = cooccurrences_df.groupBy("source_id").agg(
        F.sum("meetings").alias("all_meetings")
    )
    frequent_df = lookup_join(
        cooccurrences_df.filter(col("meetings") >= model.min_meetings),
        popularity_ranking.rows,
        ["movie_id"],
    )
    neighbours_df = top_per_key(
        frequent_df, ["source_id"], [desc("meetings"), "position"], model.per_movie
    )
    evidence = (
        col("meetings") / (col("all_meetings") + _DAMPING) / _EVIDENCE_UNIT
    ).cast("bigint")
    weighted_df = neighbours_df.join(totals_df, "source_id").select(
        "source_id", "movie_id", "popularity", evidence.alias("evidence")
    )
    return materialize(weighted_df, "companions")


def _popular_candidates(
    users_df: DataFrame, popularity_ranking: IndexedTable, k: int
) -> DataFrame:
    """Return enough popular movies per user to leave ``k`` unrated, even if they rated only the most popular ones."""
    last_position = least(col("degree") + k, lit(popularity_ranking.total)) - 1
    chunk_start = col("step")
    positions_df = users_df.withColumn(
        "step", explode(sequence(lit(0), last_position, lit(_POPULARITY_RANK_STEP)))
    ).select(
        "user_id",
        "degree",
        explode(
            sequence(
                chunk_start,
                least(chunk_start + _POPULARITY_RANK_STEP - 1, last_position),
            )
        ).alias("position"),
    )
    return lookup_join(positions_df, popularity_ranking.rows, ["position"])


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar movies for each movie, by Jaccard similarity of their user sets."""
    return similar_by_audience(read_table(spark, data_dir, "fact_rating"))


def recommend_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unrated movies to each user, using only the training split."""
    train_df, _ = split_ratings(read_table(spark, data_dir, "fact_rating"))
    return recommend(train_df)
