"""Tests for model accuracy on held-out data and for model output invariants."""

import math
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal
from statistics import fmean

import numpy as np
import pytest

from filmstrata.learning.biases import predict_ratings
from filmstrata.learning.genres import predict_missing_genres
from filmstrata.learning.recommend import (
    count_cooccurrences,
    recommend,
    recommend_movies,
)
from filmstrata.learning.segments import segment_users_by_taste
from tests.support import collect_sorted, run_sql, task_counts, write_tables

TRAINING_TIME = datetime(2024, 1, 1, 0, 0, 1)
HELD_OUT_TIME = datetime(2024, 1, 1, 0, 0, 5, 999999)


def split(data_dir):
    rows = run_sql(
        data_dir,
        "SELECT user_id, movie_id, rating::DOUBLE, second(rated_at) % 5 = 0 FROM fact_rating",
    )
    return [row[:3] for row in rows if not row[3]], [row[:3] for row in rows if row[3]]


def test_predictions_outperform_global_mean_baseline(spark, medium_dir):
    training, held_out = split(medium_dir)
    predictions = collect_sorted(predict_ratings(spark, medium_dir))
    assert [
        (user, movie, float(rating)) for user, movie, rating, _ in predictions
    ] == held_out

    global_mean = fmean(rating for *_, rating in training)
    rmse = math.sqrt(
        fmean(
            (float(rating) - prediction) ** 2 for *_, rating, prediction in predictions
        )
    )
    assert rmse <= 0.8 * math.sqrt(
        fmean((rating - global_mean) ** 2 for *_, rating in held_out)
    )


def test_held_out_ratings_do_not_leak_and_cold_start_pairs_get_predictions(
    spark, tmp_path_factory
):
    training = [
        (1, 1, Decimal("5.0"), TRAINING_TIME),
        (1, 2, Decimal("9.9"), TRAINING_TIME),
        (2, 1, Decimal("0.0"), TRAINING_TIME),
    ]

    def predict(training_rows, rating):
        held_out = [
            (user, movie, Decimal(rating), HELD_OUT_TIME)
            for user, movie in [(2, 2), (1, 9), (9, 1), (9, 9)]
        ]
        data_dir = write_tables(
            tmp_path_factory.mktemp("ratings"), fact_rating=training_rows + held_out
        )
        return [row[-1] for row in collect_sorted(predict_ratings(spark, data_dir))]

    low = predict(training, "0.5")
    high = predict(training, "5.0")
    untrained = predict([], "5.0")
    assert low == pytest.approx(high)
    assert len(untrained) == 4 and all(
        0 <= prediction <= 5 for prediction in low + untrained
    )


def get_checked_recommendations(spark, data_dir):
    """Validate and return each user's recommendations, plus a baseline of their most popular unrated movies."""
    training, _ = split(data_dir)
    popularity = Counter(movie for _, movie, _ in training)
    ranked_movies = sorted(popularity, key=lambda movie: (-popularity[movie], movie))
    rated, recs = defaultdict(set), defaultdict(list)
    for user, movie, _ in training:
        rated[user].add(movie)
    for user, rank, movie in collect_sorted(recommend_movies(spark, data_dir)):
        recs[user].append(movie)
        assert (
            rank == len(recs[user])
            and user in rated
            and movie in popularity
            and movie not in rated[user]
        )
    assert all(
        len(set(recs[user]))
        == len(recs[user])
        == min(10, len(ranked_movies) - len(rated[user]))
        for user in rated
    )
    return recs, {
        user: [movie for movie in ranked_movies if movie not in rated[user]][:10]
        for user in rated
    }


@pytest.mark.parametrize("basket_size", [3, 256, 4096])
def test_windowed_cooccurrence_counts_are_independent_of_basket_size(
    spark, basket_size
):
    ratings = spark.range(700).selectExpr(
        "id div 600 AS user_id", "id * 37 % 601 AS movie_id", "-id AS rated_at"
    )
    window_pairs = [
        (a, b)
        for a in range(700)
        for b in range(700)
        if 0 < abs(a - b) <= 5 and a // 600 == b // 600
    ]
    expected = Counter((a * 37 % 601, b * 37 % 601) for a, b in window_pairs)
    assert collect_sorted(count_cooccurrences(ratings, 5, basket_size)) == sorted(
        (*pair, n) for pair, n in expected.items()
    )


def test_recommendations_meet_popularity_baseline_hits_with_higher_coverage(
    spark, medium_dir
):
    recs, baseline = get_checked_recommendations(spark, medium_dir)
    _, held_out = split(medium_dir)
    hits, baseline_hits = (
        sum(movie in by_user.get(user, []) for user, movie, _ in held_out)
        for by_user in (recs, baseline)
    )
    coverage, baseline_coverage = (
        len(set().union(*by_user.values())) for by_user in (recs, baseline)
    )
    assert hits >= baseline_hits
    assert coverage >= 3 * baseline_coverage


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_recommendation_lists_are_full_unless_candidates_are_exhausted(
    spark, request, no_broadcast, folder
):
    get_checked_recommendations(spark, request.getfixturevalue(folder))


def test_candidate_ranking_task_count_respects_memory_budget(spark):
    ratings = spark.range(2000).selectExpr(
        "if(id < 400, 0, id div 8) AS user_id",
        "id * 37 % 601 AS movie_id",
        "id AS rated_at",
    )
    expected = collect_sorted(recommend(ratings))
    original_conf = spark.conf.getAll
    with task_counts(spark) as tasks:
        recs = recommend(ratings, task_bytes=100_000)
    assert tasks[-1] >= 24
    assert collect_sorted(recs) == expected
    assert recs.sparkSession is spark and spark.conf.getAll == original_conf


def test_genre_predictions_meet_held_out_accuracy_threshold(spark, medium_dir):
    movie_genres = set(run_sql(medium_dir, "FROM bridge_movie_genre"))
    labelled = {movie for movie, _ in movie_genres}
    target_movies = [
        movie
        for (movie,) in run_sql(medium_dir, "SELECT id FROM dim_movie")
        if movie % 5 == 0 or movie not in labelled
    ]

    predictions = collect_sorted(predict_missing_genres(spark, medium_dir))
    assert [row[:2] for row in predictions] == [
        (movie, movie in labelled) for movie in target_movies
    ]
    assert (
        fmean(
            (movie, genre) in movie_genres
            for movie, held_out, genre in predictions
            if held_out
        )
        >= 0.7
    )


def test_genre_predictions_use_full_overview_and_only_training_labels(
    spark, tmp_path_factory
):
    overviews = {
        1: "ship sea",
        2: "gun rain",
        3: "rain",
        5: "Ship, SEA!",
        -10: "secret",
        6: None,
        7: " ",
        8: "x " * 9000 + "ship sea",
    }
    movies = [
        (movie_id, "Title", None, None, overview, None)
        for movie_id, overview in overviews.items()
    ]

    def predict(movie_genres):
        data_dir = write_tables(
            tmp_path_factory.mktemp("movies"),
            dim_movie=movies,
            bridge_movie_genre=movie_genres,
        )
        return {
            movie: genre
            for movie, _, genre in collect_sorted(
                predict_missing_genres(spark, data_dir)
            )
        }

    movie_genres = [(1, 11), (2, 22), (3, 22), (5, 33), (-10, 33), (404, 44)]
    assert predict(movie_genres) == {5: 11, -10: 22, 6: 22, 7: 22, 8: 11}
    assert predict([(5, 33)]) == dict.fromkeys(overviews)


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_segments_have_low_variance_and_correct_centroid_distances(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    user_genres = run_sql(
        data_dir,
        "SELECT user_id, genre_id FROM fact_rating JOIN bridge_movie_genre USING (movie_id)",
    )
    users = sorted({user for user, _ in user_genres})
    genres = sorted({genre for _, genre in user_genres})
    counts = Counter(user_genres)
    profiles = np.array(
        [[counts[user, genre] for genre in genres] for user in users], dtype=float
    )
    profiles /= profiles.sum(axis=1, keepdims=True)

    actual_users, segments, distances = map(
        np.array, zip(*collect_sorted(segment_users_by_taste(spark, data_dir)))
    )
    assert list(actual_users) == users and set(segments) <= set(range(8))
    assert len(set(zip(map(tuple, profiles), segments))) == len(
        set(map(tuple, profiles))
    )
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in segments]
    )
    assert distances == pytest.approx(
        np.linalg.norm(profiles - centroids, axis=1), abs=1e-9
    )
    assert (distances**2).sum() <= 0.7 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


def test_fewer_profiles_than_segments(spark, tmp_path, empty_dir):
    ratings = [
        (user, movie, Decimal("3.0"), TRAINING_TIME)
        for user, movie in [(1, 1), (2, 1), (3, 404)]
    ]
    data_dir = write_tables(tmp_path, fact_rating=ratings, bridge_movie_genre=[(1, 7)])
    assert collect_sorted(segment_users_by_taste(spark, data_dir)) == [
        (1, 0, 0.0),
        (2, 0, 0.0),
    ]
    assert collect_sorted(segment_users_by_taste(spark, empty_dir)) == []
