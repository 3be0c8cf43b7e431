"""DuckDB reference query that computes the expected valid and invalid source row counts for tests."""

from filmstrata.plans.prepare_sql import SOURCE_GENRES, SOURCE_MOVIES, SOURCE_RATINGS

VALID_SOURCE_ROWS = f"""
WITH verdicts AS (
    SELECT 'genres' AS dataset, id > 0 AND length(name) BETWEEN 1 AND 20 AS passes FROM ({SOURCE_GENRES})
    UNION ALL
    SELECT 'movies', id > 0 AND length(original_title) <= 200 AND coalesce(length(original_language), 0) <= 50
           AND coalesce(revenue, 0) >= 0
           AND (genres = '' OR regexp_full_match('|' || genres, '([|][1-9][0-9]*:[^|]{{1,20}})+'))
    FROM ({SOURCE_MOVIES})
    UNION ALL
    SELECT 'ratings', user_id > 0 AND movie_id > 0 AND rating BETWEEN 0 AND 5
           AND try_cast(rating AS DECIMAL(2, 1))::DOUBLE = rating
           AND epoch_time BETWEEN -62135596800000 AND 253402300799999
    FROM ({SOURCE_RATINGS})
)
SELECT dataset, if(count(*) FILTER (passes) = count(*), 'success', 'partial') AS status,
       count(*) FILTER (passes) AS records_valid, count(*) - records_valid AS records_invalid
FROM verdicts GROUP BY dataset
"""
