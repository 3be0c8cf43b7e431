"""DuckDB reference queries that tests use to verify data read back from the bronze layer."""

from filmstrata.plans.clean_sql import SILVER

LATEST_RATINGS = f"""
WITH {SILVER}
SELECT snapshot_date, run_id, user_id, movie_id, rating, rated_at FROM bronze_ratings JOIN newest USING (run_id)
"""

RATING_LINES = """
SELECT run_id, json_object(
    'user_id', user_id, 'movie_id', movie_id, 'rating', rating::VARCHAR,
    'timestamp', replace(strftime(rated_at, '%Y-%m-%dT%H:%M:%S.%fZ'), '.000000', ''))::VARCHAR AS json_line
FROM bronze_ratings
"""
