"""DuckDB reference queries that compute the expected results for the rating stream tests."""

DAILY_GENRE_RATINGS = """
SELECT genre_id, rated_at::DATE AS rating_date, count(*) AS rating_count, avg(rating) AS mean_rating
FROM fact_rating JOIN bridge_movie_genre USING (movie_id) GROUP BY ALL
"""

RATING_SESSIONS = """
WITH gaps AS (
    SELECT *, rated_at > lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) + INTERVAL 30 MINUTES AS opens
    FROM fact_rating
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY rated_at) AS session_no FROM gaps)
SELECT user_id, min(rated_at) AS session_start, max(rated_at) AS session_end, count(*) AS rating_count,
       sum(rating)::DECIMAL(20, 1) AS rating_sum
FROM numbered GROUP BY user_id, session_no
"""
