"""DuckDB reference query for the bias-adjusted scores, used for comparison in tests."""

_ITERATION_CTES = "".join(
    f""",
movies_{n} AS MATERIALIZED (
    SELECT movie_id, count(*) AS rating_count, sum(deviation - bias) / (count(*) + 5) AS bias
    FROM centred JOIN users_{n - 1} USING (user_id) GROUP BY movie_id),
users_{n} AS MATERIALIZED (
    SELECT user_id, sum(deviation - bias) / (count(*) + 5) AS bias
    FROM centred JOIN movies_{n} USING (movie_id) GROUP BY user_id)"""
    for n in range(1, 11)
)

ADJUSTED_SCORES = f"""
WITH overall AS (SELECT avg(rating) AS mean FROM fact_rating),
centred AS MATERIALIZED (SELECT user_id, movie_id, rating::DOUBLE - mean AS deviation FROM fact_rating, overall),
users_0 AS (SELECT DISTINCT user_id, 0::DOUBLE AS bias FROM centred){_ITERATION_CTES}
SELECT movie_id, rating_count, mean + bias AS adjusted_score FROM movies_10, overall
"""
