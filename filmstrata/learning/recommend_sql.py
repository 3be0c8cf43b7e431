"""DuckDB reference query for the most similar movies, used for comparison in tests."""

SIMILAR_MOVIES = """
WITH audiences AS (SELECT user_id, movie_id, count(*) OVER (PARTITION BY movie_id) AS size FROM fact_rating),
pairs AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS shared_users,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.size, b.size HAVING count(*) >= 2
)
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, other_movie_id)::INT AS place,
       other_movie_id, shared_users, similarity
FROM pairs QUALIFY place <= 10
"""
