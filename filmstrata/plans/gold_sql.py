"""DuckDB reference queries used to test the gold tables and reports."""

from filmstrata.plans.load_sql import RATINGS_AFTER_LOAD
from filmstrata.plans.quality_sql import lower_ascii

RATING_MART = """
WITH names AS (
    SELECT movie_id, string_agg(name, '|' ORDER BY genre_id) AS joined
    FROM bridge_movie_genre JOIN dim_genre ON id = genre_id GROUP BY movie_id
)
SELECT user_id, movie_id, rating, rated_at, year(rated_at)::INT AS rating_year, title, original_language,
       coalesce(joined, '') AS genre_names, (rated_at::DATE - release_date)::INT AS days_since_release
FROM fact_rating JOIN dim_movie ON id = movie_id LEFT JOIN names USING (movie_id)
"""

MOVIE_TOTALS_AFTER_LOAD = f"""
SELECT movie_id, count(*) AS rating_count, sum(rating)::DECIMAL(20, 1) AS rating_sum,
       count(*) FILTER (change <> 'unchanged') AS changed_ratings
FROM ({RATINGS_AFTER_LOAD}) GROUP BY movie_id
"""

MOVIE_SCORECARD = """
SELECT id AS movie_id, title, count(rating) AS rating_count, avg(rating) AS mean_rating,
       median(rating::DOUBLE) AS median_rating, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM dim_movie LEFT JOIN fact_rating f ON id = f.movie_id GROUP BY id, title
"""

GENRE_SCORECARD = """
WITH links AS (SELECT genre_id, movie_id, revenue FROM bridge_movie_genre JOIN dim_movie ON id = movie_id),
catalogue AS (
    SELECT id AS genre_id, name, count(movie_id) AS movie_count,
           coalesce(sum(revenue) FILTER (revenue > 0), 0)::DECIMAL(38, 0) AS revenue_sum
    FROM dim_genre LEFT JOIN links ON id = links.genre_id GROUP BY id, name
)
SELECT genre_id, name, movie_count, revenue_sum, count(rating) AS rating_count, count(DISTINCT user_id) AS user_count,
       avg(rating) AS mean_rating
FROM catalogue LEFT JOIN (FROM links JOIN fact_rating USING (movie_id)) USING (genre_id) GROUP BY ALL
"""

TOP_MOVIES_BY_GENRE = """
WITH candidates AS (
    SELECT movie_id, title, count(*) AS rating_count, (sum(rating) * 10)::BIGINT / (count(*) * 10) AS mean_rating
    FROM fact_rating JOIN dim_movie ON id = movie_id GROUP BY ALL HAVING count(*) >= 10
)
SELECT genre_id,
       row_number() OVER (PARTITION BY genre_id ORDER BY mean_rating DESC, rating_count DESC, movie_id)::INT AS place,
       movie_id, title, rating_count, mean_rating
FROM candidates JOIN bridge_movie_genre USING (movie_id) QUALIFY place <= 10
"""

MONTHLY_RATING_TREND = """
WITH monthly AS (
    SELECT genre_id, date_trunc('month', rated_at)::DATE AS month_start, count(*) AS rating_count, sum(rating) AS total
    FROM fact_rating JOIN bridge_movie_genre USING (movie_id) GROUP BY ALL
)
SELECT genre_id, month_start, rating_count, total::DOUBLE / rating_count AS mean_rating,
       sum(rating_count) OVER (PARTITION BY genre_id ORDER BY month_start)::BIGINT AS running_count,
       sum(total::DOUBLE) OVER recent / sum(rating_count) OVER recent AS mean_3_months
FROM monthly
WINDOW recent AS (PARTITION BY genre_id ORDER BY month_start RANGE BETWEEN INTERVAL 2 MONTHS PRECEDING AND CURRENT ROW)
"""

REVENUE_BY_LANGUAGE_AND_YEAR = f"""
SELECT coalesce(spoken, 'ALL') AS language_code, coalesce(released, 'ALL') AS release_year, count(*) AS movie_count,
       count(known) AS known_count, coalesce(sum(known), 0)::DECIMAL(38, 0) AS revenue_sum, max(known) AS revenue_max
FROM (
    SELECT coalesce(nullif({lower_ascii("trim(original_language, ' ')")}, ''), 'UNKNOWN') AS spoken,
           coalesce(year(release_date)::VARCHAR, 'UNKNOWN') AS released, CASE WHEN revenue > 0 THEN revenue END AS known
    FROM dim_movie
) GROUP BY CUBE (spoken, released)
"""

USER_ACTIVITY = """
WITH taste AS (
    SELECT user_id, count(*) AS genres, first(genre_id ORDER BY movies DESC, genre_id) AS top_genre_id
    FROM (SELECT user_id, genre_id, count(*) AS movies
          FROM fact_rating JOIN bridge_movie_genre USING (movie_id) GROUP BY ALL)
    GROUP BY user_id
)
SELECT user_id, count(*) AS rating_count, avg(rating) AS mean_rating, count(DISTINCT rated_at::DATE) AS active_days,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at, coalesce(genres, 0) AS genre_count, top_genre_id
FROM fact_rating LEFT JOIN taste USING (user_id) GROUP BY ALL
"""

RATING_DISTRIBUTION = """
SELECT genre_id, rating, count(*) AS rating_count, count(*) / sum(count(*)) OVER genre AS rating_share,
       sum(count(*)) OVER (genre ORDER BY rating) / sum(count(*)) OVER genre AS cumulative_share
FROM fact_rating JOIN bridge_movie_genre USING (movie_id) GROUP BY genre_id, rating
WINDOW genre AS (PARTITION BY genre_id)
"""

GENRE_PAIRS = """
WITH links AS (SELECT *, count(*) OVER (PARTITION BY genre_id) AS size FROM (SELECT DISTINCT * FROM bridge_movie_genre))
SELECT a.genre_id AS genre_a, b.genre_id AS genre_b, count(DISTINCT movie_id) AS movie_count,
       count(DISTINCT movie_id) * (SELECT count(DISTINCT movie_id) FROM links) / (a.size * b.size) AS lift,
       count(rating) AS rating_count, avg(rating) AS mean_rating
FROM links a JOIN links b USING (movie_id) LEFT JOIN fact_rating USING (movie_id)
WHERE a.genre_id < b.genre_id GROUP BY a.genre_id, b.genre_id, a.size, b.size
"""

USER_RETENTION = """
WITH cohorts AS (
    SELECT user_id, date_trunc('month', min(rated_at))::DATE AS cohort_month FROM fact_rating GROUP BY user_id
),
sizes AS (SELECT cohort_month, count(*) AS cohort_users FROM cohorts GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, rated_at::DATE)::INT AS months_since,
       count(DISTINCT user_id) AS active_users, cohort_users, active_users / cohort_users AS retention
FROM fact_rating JOIN cohorts USING (user_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_users
"""

_REPORTS = {
    "movie_scorecard": MOVIE_SCORECARD,
    "genre_scorecard": GENRE_SCORECARD,
    "top_movies_by_genre": TOP_MOVIES_BY_GENRE,
    "monthly_rating_trend": MONTHLY_RATING_TREND,
    "rating_distribution": RATING_DISTRIBUTION,
    "revenue_by_language_and_year": REVENUE_BY_LANGUAGE_AND_YEAR,
    "genre_pairs": GENRE_PAIRS,
    "user_activity": USER_ACTIVITY,
    "user_retention": USER_RETENTION,
}

REPORT_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count FROM ({query})"
    for name, query in _REPORTS.items()
)
