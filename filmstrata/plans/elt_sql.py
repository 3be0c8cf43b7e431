"""DuckDB reference SQL for the warehouse state after a full run, used to compute expected test results."""

from filmstrata.plans.extract_sql import (
    RUN_MANIFESTS,
    VALID_GENRES,
    VALID_MOVIES,
    VALID_RATINGS,
)
from filmstrata.plans.load_sql import MERGES

_LATEST_RUN_FILTER = "run_id = (SELECT max(run_id) FROM api_pages)"

LATEST_RUN_BATCHES = f"""
run_state AS (
    SELECT count(*) FILTER (status = 'failed') = 0 AS run_finished FROM ({RUN_MANIFESTS}) WHERE {_LATEST_RUN_FILTER}
),
first_movies AS (
    SELECT * FROM ({VALID_MOVIES}) WHERE {_LATEST_RUN_FILTER}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetch_id, page_position) = 1
),
genre_batch AS (SELECT id, name FROM ({VALID_GENRES}) WHERE {_LATEST_RUN_FILTER}),
movie_batch AS (SELECT id, title, release_date, original_language, overview, revenue FROM first_movies),
bridge_batch AS (
    SELECT DISTINCT id AS movie_id, unnest(regexp_extract_all(genres, '(?:^|[|])([0-9]+):', 1))::BIGINT AS genre_id
    FROM first_movies
),
fact_batch AS (
    SELECT user_id, movie_id, rating, rated_at FROM ({VALID_RATINGS})
    WHERE {_LATEST_RUN_FILTER} AND movie_id IN (SELECT id FROM movie_batch)
)"""


def _post_load_cte(name: str, table: str) -> str:
    is_loaded = f"(SELECT {name}_loaded FROM outcomes)"
    return f"{name}_after AS (FROM {name}_merged WHERE {is_loaded} UNION ALL FROM {table} WHERE NOT {is_loaded})"


MOVIES_AFTER_RUN = f"""
WITH {LATEST_RUN_BATCHES}, {MERGES},
outcomes AS (
    SELECT run_finished AND genre_ok AS genre_loaded, genre_loaded AND movie_ok AS movie_loaded,
           movie_loaded AND unknown_genres = 0 AS bridge_loaded, bridge_loaded AND fact_ok AS fact_loaded
    FROM run_state, rules,
         (SELECT count(*) AS unknown_genres FROM bridge_batch WHERE genre_id NOT IN (SELECT id FROM genre_merged))
),
{_post_load_cte("genre", "dim_genre")}, {_post_load_cte("movie", "dim_movie")},
{_post_load_cte("bridge", "bridge_movie_genre")}, {_post_load_cte("fact", "fact_rating")},
names AS (
    SELECT movie_id AS id, string_agg(name, '|' ORDER BY genre_id) AS joined
    FROM bridge_after JOIN genre_after g ON g.id = genre_id GROUP BY movie_id
),
totals AS (
    SELECT movie_id AS id, count(*) AS n, sum(rating) AS total, max(rated_at) AS latest FROM fact_after GROUP BY ALL
)
SELECT movie_after.*, coalesce(joined, '') AS genre_names, coalesce(n, 0) AS rating_count,
       coalesce(total, 0)::DECIMAL(20, 1) AS rating_sum, latest AS last_rated_at
FROM movie_after LEFT JOIN names USING (id) LEFT JOIN totals USING (id)
"""
