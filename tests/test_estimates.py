"""Tests comparing approximate queries with exact results, including on inputs that exceed sketch capacity."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import array, col, explode, lit, when

from filmstrata.plans import estimates
from filmstrata.session import create_metadata_df
from tests.support import collect_sorted, run_sql

parametrize_data_dirs = pytest.mark.parametrize(
    "data_dir", ["medium_dir", "awkward_dir", "empty_dir"], indirect=True
)


@pytest.fixture
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_rows(rows):
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    return groups


@parametrize_data_dirs
def test_audience_sizes_approximate_exact_distinct_counts(spark, data_dir):
    exact_rows = run_sql(
        data_dir,
        """SELECT genre_id, coalesce(year(rated_at)::VARCHAR, 'ALL'), count(*), count(DISTINCT user_id)
           FROM fact_rating JOIN bridge_movie_genre USING (movie_id) GROUP BY genre_id, ROLLUP (year(rated_at))""",
    )
    expected = [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=2)) for row in exact_rows
    ]
    assert collect_sorted(estimates.approx_audience_sizes(spark, data_dir)) == expected


@parametrize_data_dirs
def test_revenue_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    statement = "SELECT genre_id, revenue FROM dim_movie JOIN bridge_movie_genre ON id = movie_id WHERE revenue > 0"
    revenues = group_rows(run_sql(data_dir, statement))
    actual = collect_sorted(estimates.approx_revenue_quantiles(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (genre, percentile, len(revenues[genre]))
        for genre in revenues
        for percentile in (25, 50, 75, 90, 99)
    ]
    for genre, percentile, count, estimate in actual:
        ranks = range(
            bisect_left(revenues[genre], estimate) + 1,
            bisect_right(revenues[genre], estimate) + 1,
        )
        assert any(
            abs(rank - count * percentile / 100) <= 0.01 * count + 1 for rank in ranks
        )


@parametrize_data_dirs
def test_hot_movies_satisfy_heavy_hitter_bounds(spark, data_dir):
    movies_by_run = group_rows(
        run_sql(
            data_dir,
            "SELECT run_id, movie_id FROM bronze_ratings WHERE movie_id IS NOT NULL",
        )
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted(estimates.approx_hot_movies(spark, data_dir))
    }
    for run_id, movies in movies_by_run.items():
        for movie, count in Counter(movies).items():
            if (run_id, movie) in actual:
                assert count >= 0.005 * len(movies)
                assert actual.pop((run_id, movie)) == (
                    len(movies),
                    pytest.approx(count, abs=0.0025 * len(movies)),
                )
            else:
                assert count < 0.01 * len(movies)
    assert actual == {}


@parametrize_data_dirs
def test_run_overlap_approximates_jaccard_similarity(spark, data_dir):
    rows = run_sql(
        data_dir,
        "SELECT run_id, user_id || ':' || movie_id AS pair FROM bronze_ratings WHERE pair IS NOT NULL",
    )
    keys_by_run = {run_id: set(pairs) for run_id, pairs in group_rows(rows).items()}
    assert collect_sorted(estimates.approx_run_overlap(spark, data_dir)) == [
        (
            a,
            b,
            *[
                pytest.approx(len(keys_by_run[run_id]), rel=0.05, abs=2)
                for run_id in (a, b)
            ],
            pytest.approx(
                len(keys_by_run[a] & keys_by_run[b])
                / len(keys_by_run[a] | keys_by_run[b]),
                abs=0.05,
            ),
        )
        for a, b in combinations(keys_by_run, 2)
    ]


def test_errors_stay_bounded_when_input_exceeds_sketch_capacity(spark, tmp_path):
    n_rows, id_col = 400_000, col("id")
    range_df = spark.range(n_rows, numPartitions=8)
    movie_id = (
        when(id_col % 3 == 0, -1)
        .when(id_col % 99 == 1, -2)
        .when(id_col % 201 == 2, -3)
        .otherwise(id_col)
    )
    ratings_df = range_df.select(
        lit("a").alias("run_id"), id_col.alias("user_id"), movie_id.alias("movie_id")
    )

    hot_movies = collect_sorted(estimates.find_hot_movies(ratings_df))
    assert hot_movies == [
        ("a", movie, n_rows, pytest.approx(n_rows / step, abs=0.0025 * n_rows))
        for movie, step in ((-2, 99), (-1, 3))
    ]

    subset_df = ratings_df.filter(col("user_id") < n_rows / 4).withColumn(
        "run_id", lit("b")
    )
    [overlap] = collect_sorted(
        estimates.estimate_run_overlap(ratings_df.union(subset_df).union(subset_df))
    )
    assert overlap[2:] == pytest.approx((n_rows, n_rows / 4, 0.25), rel=0.05)

    bridge_df = range_df.select(id_col.alias("movie_id"), lit(1).alias("genre_id"))
    quantiles = collect_sorted(
        estimates.estimate_revenue_quantiles(
            range_df.withColumn("revenue", 2**60 + 1 + 2 * id_col), bridge_df
        )
    )
    assert all(
        value % 2 and abs((value - 2**60) / 2 / n_rows - percentile / 100) < 0.01
        for _, percentile, _, value in quantiles
    )

    rated_at = explode(
        array(lit("2023-01-01"), lit("2024-01-01")).cast("array<timestamp_ntz>")
    )
    two_year_ratings_df = range_df.select(
        id_col.alias("user_id"), lit(1).alias("movie_id"), rated_at.alias("rated_at")
    )
    single_row_bridge_df = create_metadata_df(
        spark, [(1, 1)], "movie_id int, genre_id int"
    )
    audiences_df = estimates.estimate_audience_sizes(
        estimates.write_audience_sketches(
            single_row_bridge_df, two_year_ratings_df, str(tmp_path / "sketches")
        )
    )
    assert [row[-1] for row in collect_sorted(audiences_df)] == pytest.approx(
        [n_rows] * 3, rel=0.05
    )
