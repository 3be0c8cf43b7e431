"""DuckDB reference SQL for the exports, used to compute expected test results."""

PAGED_RATINGS = """
SELECT user_id, movie_id, rating, rated_at, place // 2000 * 2000 AS page_offset, (place % 2000)::INT AS page_position,
       CASE WHEN page_offset + 2000 < total THEN page_offset + 2000 END AS next_offset
FROM (SELECT *, row_number() OVER (ORDER BY rated_at, user_id, movie_id) - 1 AS place, count(*) OVER () AS total
      FROM fact_rating)
"""

MOVIE_RECORDS = """
WITH lists AS (
    SELECT movie_id AS id, string_agg(genre_id || ':' || name, '|' ORDER BY genre_id) AS joined,
           list({'id': genre_id, 'name': name} ORDER BY genre_id) AS nested
    FROM bridge_movie_genre JOIN dim_genre g ON g.id = genre_id GROUP BY movie_id
)
SELECT id, strftime(release_date, '%a, %d %b %Y 00:00:00 GMT') AS release_text, coalesce(joined, '') AS genres,
       json_object('id', id, 'title', title, 'original_language', original_language, 'release_date', release_text,
                   'overview', overview, 'revenue', revenue, 'genres', coalesce(nested, []))::VARCHAR AS record_json
FROM dim_movie LEFT JOIN lists USING (id)
"""
