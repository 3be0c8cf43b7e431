"""Baseline rating model (global mean + movie bias + user bias), fitted by alternating least squares."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
)

from filmstrata.functions.ratings import mean_of, sum_ratings
from filmstrata.learning.holdout import split_ratings
from filmstrata.model import HIGHEST_RATING, LOWEST_RATING
from filmstrata.operators.joins import lookup_join, repeated_lookups
from filmstrata.session import materialize
from filmstrata.sources.tables import read_table

# Size of one row: key, bias and row header.
_BYTES_PER_BIAS = 24


@dataclass(frozen=True)
class BiasModel:
    """Fitted bias model. ``movies`` and ``users`` each have an id column, ``rating_count`` and ``bias``."""

    mean: float
    movies: DataFrame
    users: DataFrame

    def predict(self, pairs_df: DataFrame) -> DataFrame:
        """Add ``predicted_rating``, clamped to the rating scale. Unseen users and movies get a bias of 0."""
        prediction = lit(self.mean)
        joined_df = pairs_df
        for key, biases_df in (("movie_id", self.movies), ("user_id", self.users)):
            joined_df = lookup_join(
                joined_df,
                biases_df.select(key, col("bias").alias(f"{key}_bias")),
                [key],
                "left",
            )
            prediction += coalesce(f"{key}_bias", lit(0.0))
        clamped = greatest(least(prediction, lit(HIGHEST_RATING)), lit(LOWEST_RATING))
        return joined_df.select(*pairs_df.columns, clamped.alias("predicted_rating"))


def fit_biases(ratings_df: DataFrame, passes: int, damping: float) -> BiasModel:
    """Alternately fit movie and user biases for ``passes`` iterations, starting from user biases of 0.

    ``damping`` regularizes the fit by acting as that many extra zero-bias ratings, shrinking movies and users
    with few ratings towards the mean. Each iteration shuffles only biases and partial sums, not the ratings.
    """
    mean, movie_count, user_count = ratings_df.agg(
        mean_of(sum_ratings(col("rating")), count("*")),
        approx_count_distinct("movie_id"),
        approx_count_distinct("user_id"),
    ).first()
    mean = (LOWEST_RATING + HIGHEST_RATING) / 2 if mean is None else mean
    centred_df = ratings_df.select(
        "user_id", "movie_id", (col("rating").cast("double") - mean).alias("deviation")
    )

    def estimate_biases(key: str, joined_df: DataFrame) -> DataFrame:
        bias = F.sum(col("deviation") - col("bias")) / (count("*") + damping)
        return joined_df.groupBy(key).agg(
            count("*").alias("rating_count"), bias.alias("bias")
        )

    with (
        repeated_lookups(
            centred_df, ["user_id"], user_count * _BYTES_PER_BIAS
        ) as join_user_biases,
        repeated_lookups(
            centred_df, ["movie_id"], movie_count * _BYTES_PER_BIAS
        ) as join_movie_biases,
    ):
        movie_biases_df = estimate_biases(
            "movie_id", centred_df.withColumn("bias", lit(0.0))
        )
        for _ in range(passes - 1):
            user_biases_df = estimate_biases(
                "user_id", join_movie_biases(movie_biases_df)
            )
            movie_biases_df = materialize(
                estimate_biases("movie_id", join_user_biases(user_biases_df)),
                "movie-biases",
            )
        user_biases_df = materialize(
            estimate_biases("user_id", join_movie_biases(movie_biases_df)),
            "user-biases",
        )
    return BiasModel(mean, movie_biases_df, user_biases_df)


def bias_adjusted_movie_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score movies after correcting for user bias, shrinking movies with few ratings towards the mean."""
    model = fit_biases(read_table(spark, data_dir, "fact_rating"), passes=10, damping=5)
    return model.movies.select(
        "movie_id", "rating_count", (col("bias") + model.mean).alias("adjusted_score")
    )


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the bias model on 80% of the ratings and predict the 20% holdout set."""
    train_df, holdout_df = split_ratings(read_table(spark, data_dir, "fact_rating"))
    return fit_biases(train_df, passes=2, damping=1.5).predict(
        holdout_df.select("user_id", "movie_id", "rating")
    )
