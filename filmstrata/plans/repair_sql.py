"""DuckDB reference query for the warehouse after merging duplicate movies, used as a test oracle."""

from filmstrata.plans.quality_sql import DUPLICATE_CLUSTERS

MOVIES_AFTER_MERGE = f"""
WITH moves AS (
    SELECT id AS movie_id, min(id) OVER (PARTITION BY cluster_id) AS survivor_id
    FROM ({DUPLICATE_CLUSTERS}) SEMI JOIN dim_movie USING (id)
),
genres AS (
    SELECT id, string_agg(genre_id, ',' ORDER BY genre_id) AS genre_ids
    FROM (SELECT DISTINCT coalesce(survivor_id, movie_id) AS id, genre_id
          FROM bridge_movie_genre LEFT JOIN moves USING (movie_id))
    GROUP BY id
),
ratings AS (
    SELECT id, count(*) AS rating_count, sum(rating) AS rating_sum, max(rated_at) AS last_rated_at
    FROM (SELECT coalesce(survivor_id, movie_id) AS id, rating, rated_at
          FROM fact_rating LEFT JOIN moves USING (movie_id)
          QUALIFY row_number() OVER (PARTITION BY user_id, id ORDER BY rated_at DESC, rating DESC) = 1)
    GROUP BY id
)
SELECT id, title, (SELECT count(*) FROM moves WHERE survivor_id = id AND movie_id <> id) AS merged_movies,
       coalesce(genre_ids, '') AS genre_ids, coalesce(rating_count, 0) AS rating_count,
       coalesce(rating_sum, 0)::DECIMAL(20, 1) AS rating_sum, last_rated_at
FROM dim_movie LEFT JOIN genres USING (id) LEFT JOIN ratings USING (id)
WHERE id NOT IN (SELECT movie_id FROM moves WHERE movie_id <> survivor_id)
"""
