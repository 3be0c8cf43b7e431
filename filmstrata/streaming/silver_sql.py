"""DuckDB reference queries that give tests the expected final state of the silver streaming jobs."""

from filmstrata.plans.clean_sql import COMPLETE_RATING
from filmstrata.plans.prepare_sql import iso_date

LATEST_RATINGS = f"""
SELECT * FROM (
    FROM fact_rating
    UNION ALL
    SELECT user_id, movie_id, rating, rated_at FROM bronze_ratings
    WHERE {COMPLETE_RATING} AND rating BETWEEN 0 AND 5 AND movie_id IN (SELECT id FROM dim_movie)
) QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1
"""

NEWEST_MOVIES = f"""
SELECT id, title, {iso_date("release_date")} AS release_date, original_language, overview, revenue,
       coalesce(array_to_string(list_sort(list_distinct(list_transform(genres, lambda g: g.id))), ','), '')
           AS genre_ids,
       run_id
FROM bronze_movies JOIN ingest_runs USING (run_id) WHERE status IN ('success', 'partial')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_id DESC, seq) = 1
"""

DISTINCT_RATINGS = f"SELECT DISTINCT user_id, movie_id, rating, rated_at FROM bronze_ratings WHERE {COMPLETE_RATING}"

RELEASED_RATING_TOTALS = f"""
SELECT run_id, movie_id, count(*) AS rating_count, sum(rating)::DECIMAL(20, 1) AS rating_sum,
       max(rated_at) AS last_rated_at
FROM bronze_ratings r
WHERE {COMPLETE_RATING} AND EXISTS (FROM bronze_movies m WHERE m.run_id = r.run_id AND m.id = r.movie_id)
GROUP BY ALL
"""
