"""Genre classification from movie overviews using multinomial naive Bayes, with the model stored as a table.

The vocabulary is unbounded and never collected to the driver. Training is an aggregation and scoring is a join.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    struct,
)

from filmstrata.functions.lists import array_literal
from filmstrata.operators.frames import union_by_name
from filmstrata.operators.joins import lookup_join
from filmstrata.session import materialize
from filmstrata.sources.tables import read_tables

# Word counts are smoothed with an all-genre background distribution, weighted at this many times an average genre.
_BACKGROUND_WEIGHT = 3

# Scores are summed as fixed-point integers in this unit, so identical overviews score the same in any summation order.
_SCORE_UNIT = 1e-6


def _tokenize_overviews(movies_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each overview into words, deduplicated so that very long overviews do not dominate."""
    words = array_distinct(
        regexp_extract_all(lower("overview"), lit(r"[\p{L}\p{N}]+"), 0)
    )
    return movies_df.select(*passthrough_cols, explode(words).alias("word"))


def predict_genres(labelled_df: DataFrame, unlabelled_df: DataFrame) -> DataFrame:
    """Train on ``labelled_df`` (overview, genre_ids) and predict one genre per ``unlabelled_df`` (movie_id, overview).

    Movies with no in-vocabulary words get the most common genre. The result is empty if there are no labels.
    """
    examples_df = labelled_df.select("overview", explode("genre_ids").alias("genre_id"))
    frequencies_df = (
        _tokenize_overviews(examples_df, "genre_id")
        .groupBy("word", "genre_id")
        .agg(count("*").alias("uses"))
    )
    counts_df = materialize(frequencies_df, "word-counts")
    movie_count_by_genre = dict(examples_df.groupBy("genre_id").count().collect())
    word_count_by_genre = dict(counts_df.groupBy("genre_id").sum("uses").collect())
    background_scale = _BACKGROUND_WEIGHT / max(len(movie_count_by_genre), 1)
    background_word_count = background_scale * max(sum(word_count_by_genre.values()), 1)

    # A word's log-likelihood ratio against the background splits into a per-genre penalty for every known
    # word, plus a gain if the word occurs in that genre. Only the gains need rows, so the model stays sparse.
    genre_params = [
        {
            "genre_id": genre_id,
            "prior": int(math.log(movie_count) / _SCORE_UNIT),
            "word_cost": int(
                math.log1p(word_count_by_genre.get(genre_id, 0) / background_word_count)
                / _SCORE_UNIT
            ),
        }
        for genre_id, movie_count in movie_count_by_genre.items()
    ]
    background_df = counts_df.groupBy("word").agg(
        (F.sum("uses") * background_scale).alias("expected")
    )
    gain = (log1p(col("uses") / col("expected")) / _SCORE_UNIT).cast("bigint")
    gains_df = materialize(
        counts_df.join(background_df, "word").select(
            "word", "genre_id", gain.alias("score")
        ),
        "word-gains",
    )

    words_df = _tokenize_overviews(unlabelled_df, "movie_id")
    known_words_df = lookup_join(words_df, background_df, ["word"], "left_semi")
    base_scores_df = (
        union_by_name([known_words_df, unlabelled_df.select("movie_id")])
        .groupBy("movie_id")
        .agg(count("word").alias("words"))
        .select(
            "*",
            inline(
                array_literal(
                    genre_params,
                    "struct<genre_id: bigint, prior: bigint, word_cost: bigint>",
                )
            ),
        )
        .select(
            "movie_id",
            "genre_id",
            (col("prior") - col("words") * col("word_cost")).alias("score"),
        )
    )
    grouped_scores = union_by_name(
        [base_scores_df, lookup_join(words_df, gains_df, ["word"])]
    ).groupBy("movie_id", "genre_id")
    best_genre = F.min(struct(-col("score"), "genre_id"))["genre_id"].alias(
        "predicted_genre_id"
    )
    return (
        grouped_scores.agg(F.sum("score").alias("score"))
        .groupBy("movie_id")
        .agg(best_genre)
    )


def suggest_genres(movies_df: DataFrame, bridge_df: DataFrame) -> DataFrame:
    """Predict a genre for each unlabelled movie, and for the 20% of labelled movies held out for evaluation."""
    labels_df = bridge_df.groupBy("movie_id").agg(
        collect_set("genre_id").alias("genre_ids")
    )
    is_holdout = isnotnull("genre_ids") & (col("movie_id") % 5 == 0)
    overviews_df = movies_df.select(col("id").alias("movie_id"), "overview")
    corpus_df = materialize(
        overviews_df.join(labels_df, "movie_id", "left").withColumn(
            "held_out", is_holdout
        ),
        "overviews",
    )

    needs_prediction = col("held_out") | isnull("genre_ids")
    predictions_df = predict_genres(
        corpus_df.filter(~needs_prediction),
        corpus_df.filter(needs_prediction).select("movie_id", "overview"),
    )
    return (
        corpus_df.filter(needs_prediction)
        .select("movie_id", "held_out")
        .join(predictions_df, "movie_id", "left")
    )


def predict_missing_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier on movie overviews and predict a genre for each unlabelled or held-out movie."""
    return suggest_genres(
        *read_tables(spark, data_dir, "dim_movie", "bridge_movie_genre")
    )
