"""DuckDB reference queries that tests use to verify the silver tables."""

from filmstrata.plans.prepare_sql import iso_date

COMPLETE_RATING = "user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND rated_at IS NOT NULL"

SILVER = f"""
snapshots AS (
    SELECT snapshot_date, max(run_id) AS run_id, row_number() OVER (ORDER BY snapshot_date) AS snapshot_no
    FROM ingest_runs WHERE status IN ('success', 'partial') GROUP BY snapshot_date
),
newest AS (FROM snapshots ORDER BY snapshot_date DESC LIMIT 1),
first_records AS (
    SELECT * FROM bronze_movies JOIN snapshots USING (run_id) QUALIFY seq = min(seq) OVER (PARTITION BY run_id, id)
),
silver_genre AS (SELECT snapshot_date, id, name FROM bronze_genres JOIN snapshots USING (run_id)),
silver_movie AS (
    SELECT snapshot_date, id, title, {iso_date("release_date")} AS release_date, original_language, overview, revenue
    FROM first_records
),
silver_bridge AS (
    SELECT DISTINCT snapshot_date, id AS movie_id, genre.id AS genre_id
    FROM (SELECT snapshot_date, id, unnest(genres) AS genre FROM first_records) WHERE genre.id IS NOT NULL
),
silver_fact AS (
    SELECT snapshot_date, user_id, movie_id, rating, rated_at FROM bronze_ratings r JOIN snapshots USING (run_id)
    WHERE {COMPLETE_RATING} AND EXISTS (FROM bronze_movies m WHERE m.run_id = r.run_id AND m.id = r.movie_id)
)"""

SILVER_GENRES = f"WITH {SILVER} FROM silver_genre"
SILVER_MOVIES = f"WITH {SILVER} FROM silver_movie"
SILVER_GENRE_LINKS = f"WITH {SILVER} FROM silver_bridge"
SILVER_RATINGS = f"WITH {SILVER} FROM silver_fact"


def _row_counts_sql(table_name: str, bronze_table: str, silver_table: str) -> str:
    return f"""
SELECT snapshot_date, '{table_name}' AS table_name, (SELECT count(*) FROM {bronze_table} b WHERE b.run_id = s.run_id) AS rows_read,
       (SELECT count(*) FROM {silver_table} c WHERE c.snapshot_date = s.snapshot_date) AS rows_written
FROM snapshots s"""


SILVER_ROW_COUNTS = f"""
WITH {SILVER} {_row_counts_sql("dim_genre", "bronze_genres", "silver_genre")}
UNION ALL {_row_counts_sql("dim_movie", "bronze_movies", "silver_movie")}
UNION ALL {_row_counts_sql("bridge_movie_genre", "bronze_movies", "silver_bridge")}
UNION ALL {_row_counts_sql("fact_rating", "bronze_ratings", "silver_fact")}
"""
