"""DuckDB reference queries used to test the warehouse state after a load."""

from filmstrata.plans.clean_sql import COMPLETE_RATING, SILVER

# CTEs that upsert each batch into its table and check single-table constraints.
MERGES = """
genre_merged AS (FROM genre_batch UNION ALL FROM dim_genre ANTI JOIN genre_batch USING (id)),
movie_merged AS (FROM movie_batch UNION ALL FROM dim_movie ANTI JOIN movie_batch USING (id)),
bridge_merged AS (FROM bridge_batch UNION FROM bridge_movie_genre),
fact_merged AS (FROM fact_batch UNION ALL FROM fact_rating ANTI JOIN fact_batch USING (user_id, movie_id)),
rules AS (
    SELECT (SELECT count(DISTINCT id) = count(*) AND count(DISTINCT name) = count(*)
                   AND coalesce(max(length(name)), 0) <= 20 FROM genre_merged) AS genre_ok,
           NOT EXISTS (FROM movie_merged WHERE title IS NULL OR length(title) > 200 OR length(original_language) > 50)
           AND NOT EXISTS (SELECT 1 FROM movie_merged WHERE release_date IS NOT NULL
                           GROUP BY title, release_date HAVING count(*) > 1) AS movie_ok,
           NOT EXISTS (FROM fact_batch WHERE rating NOT BETWEEN 0 AND 5)
           AND NOT EXISTS (SELECT 1 FROM fact_batch GROUP BY user_id, movie_id HAVING count(*) > 1) AS fact_ok
)"""

_LATEST_BATCHES = ", ".join(
    f"{name}_batch AS (SELECT * EXCLUDE (snapshot_date) FROM silver_{name} SEMI JOIN newest USING (snapshot_date))"
    for name in ("genre", "movie", "bridge", "fact")
)


def _after_load_sql(
    cte_prefix: str, table: str, join_key: str, load_condition: str
) -> str:
    return f"""
WITH {SILVER}, {_LATEST_BATCHES}, {MERGES},
result AS (FROM {cte_prefix}_merged WHERE {load_condition} UNION ALL FROM {table} WHERE NOT ({load_condition})),
changed AS (FROM result EXCEPT FROM {table})
SELECT *, 'unchanged' AS change FROM (FROM result INTERSECT FROM {table})
UNION ALL SELECT *, 'updated' FROM changed SEMI JOIN {table} USING ({join_key})
UNION ALL SELECT *, 'inserted' FROM changed ANTI JOIN {table} USING ({join_key})
"""


GENRES_AFTER_LOAD = _after_load_sql(
    "genre", "dim_genre", "id", "(SELECT genre_ok FROM rules)"
)
MOVIES_AFTER_LOAD = _after_load_sql(
    "movie", "dim_movie", "id", "(SELECT movie_ok FROM rules)"
)
GENRE_LINKS_AFTER_LOAD = _after_load_sql(
    "bridge",
    "bridge_movie_genre",
    "movie_id, genre_id",
    "NOT EXISTS (FROM bridge_batch WHERE genre_id NOT IN (SELECT id FROM genre_merged))",
)
RATINGS_AFTER_LOAD = _after_load_sql(
    "fact", "fact_rating", "user_id, movie_id", "(SELECT fact_ok FROM rules)"
)

BACKFILLED_RATINGS = f"""
WITH winners AS (
    SELECT user_id, movie_id, rating, rated_at, run_id AS source_run_id
    FROM bronze_ratings JOIN ingest_runs USING (run_id)
    WHERE status IN ('success', 'partial') AND {COMPLETE_RATING} AND rating BETWEEN 0 AND 5
      AND movie_id IN (SELECT id FROM dim_movie)
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY run_id DESC, rated_at DESC, rating DESC) = 1
)
FROM winners UNION ALL SELECT *, NULL FROM fact_rating ANTI JOIN winners USING (user_id, movie_id)
"""

WITHDRAWN_ROWS = f"""
WITH {SILVER},
gone_movies AS (SELECT id FROM dim_movie, newest EXCEPT SELECT id FROM bronze_movies JOIN newest USING (run_id)),
gone_genres AS (SELECT id FROM dim_genre, newest EXCEPT SELECT id FROM bronze_genres JOIN newest USING (run_id))
SELECT 'dim_movie' AS table_name, id::VARCHAR AS row_key FROM gone_movies
UNION ALL SELECT 'dim_genre', id::VARCHAR FROM gone_genres
UNION ALL SELECT 'bridge_movie_genre', movie_id || ':' || genre_id FROM bridge_movie_genre
          WHERE movie_id IN (FROM gone_movies) OR genre_id IN (FROM gone_genres)
UNION ALL SELECT 'fact_rating', user_id || ':' || movie_id FROM fact_rating WHERE movie_id IN (FROM gone_movies)
"""
