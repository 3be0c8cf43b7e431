"""DuckDB reference queries that compute the expected API responses for tests."""


def _integer_argument(column: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, ' *[+-]?[0-9]{{1,18}} *') THEN trim({column})::BIGINT END"


_REQUESTS = f"""
requests AS (
    SELECT DISTINCT request_id, route, movie_id,
           least(greatest(coalesce({_integer_argument("limit_arg")}, 20), 0), 2000)::INT AS page_limit,
           greatest(coalesce({_integer_argument("offset_arg")}, 0), 0) AS page_offset
    FROM api_requests
)"""

_PAGE_RANGE_CONDITION = "c.place >= page_offset AND c.place < page_offset + page_limit"

PAGE_ENVELOPES = f"""
WITH {_REQUESTS}, counted AS (
    SELECT *, CASE route
        WHEN 'genres' THEN (SELECT count(*) FROM dim_genre)
        WHEN 'movies' THEN (SELECT count(*) FROM dim_movie)
        WHEN 'ratings' THEN (SELECT count(*) FROM fact_rating)
        ELSE (SELECT count(*) FROM fact_rating f WHERE f.movie_id = r.movie_id) END AS total
    FROM requests r WHERE route IN ('genres', 'movies', 'ratings', 'movie_ratings')
)
SELECT request_id, page_limit, page_offset, greatest(least(page_limit, total - page_offset), 0)::INT AS page_count,
       total,
       CASE WHEN page_limit > 0 AND page_offset + page_limit < total THEN page_offset + page_limit END AS next_offset
FROM counted
"""

CATALOG_PAGES = f"""
WITH {_REQUESTS}, c AS (
    SELECT 'movies' AS route, id, title AS label, row_number() OVER (ORDER BY id) - 1 AS place FROM dim_movie
    UNION ALL SELECT 'genres', id, name, row_number() OVER (ORDER BY id) - 1 FROM dim_genre
)
SELECT request_id, (place - page_offset)::INT AS page_position, id, label
FROM requests r JOIN c ON c.route = r.route AND {_PAGE_RANGE_CONDITION}
"""

RATING_PAGES = f"""
WITH {_REQUESTS},
c AS (SELECT *, row_number() OVER (ORDER BY rated_at, user_id, movie_id) - 1 AS place FROM fact_rating)
SELECT request_id, (place - page_offset)::INT AS page_position, user_id, c.movie_id, rating, rated_at
FROM requests JOIN c ON {_PAGE_RANGE_CONDITION} WHERE route = 'ratings'
"""

MOVIE_RATING_PAGES = f"""
WITH {_REQUESTS},
c AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY rated_at, user_id) - 1 AS place FROM fact_rating)
SELECT request_id, (place - page_offset)::INT AS page_position, user_id, c.movie_id, rating, rated_at
FROM requests r JOIN c ON c.movie_id = r.movie_id AND {_PAGE_RANGE_CONDITION} WHERE route = 'movie_ratings'
"""

MOVIE_LOOKUPS = f"""
WITH {_REQUESTS}
SELECT request_id, movie_id, if(id IS NULL, 404, 200) AS http_status,
       title, release_date, original_language, overview, revenue
FROM requests LEFT JOIN dim_movie ON id = movie_id WHERE route = 'movie'
"""
