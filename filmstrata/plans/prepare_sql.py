"""DuckDB reference queries for source preparation, used as test oracles."""

_FIELD_PATTERN = r"""(?:"(?:[^"]|"")*"|[^",\r\n]*)"""


def _split_csv_sql(table: str, num_fields: int) -> str:
    return f"""
    SELECT line_no, csv_line,
           CASE WHEN regexp_full_match(csv_line, '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{num_fields - 1}}}') THEN list_transform(
               regexp_extract_all(csv_line || ',', '({_FIELD_PATTERN}),', 1),
               lambda x: nullif(if(starts_with(x, '"'), replace(x[2:-2], '""', '"'), x), ''))
           END AS f
    FROM {table}"""


def _integer(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS BIGINT) END"


def iso_date(expr: str) -> str:
    format_check = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'"
    return f"CASE WHEN {format_check} THEN try_cast({expr} AS DATE) END"


_MOVIE_LINES = rf"""
movie_fields AS ({_split_csv_sql("movie_csv", 9)}),
movie_values AS (
    SELECT *, regexp_replace(f[2], '''([^'']*)''|"([^"]*)"', '"\1\2"', 'g') AS list_text,
           CASE WHEN json_valid(list_text) AND starts_with(trim(list_text), '[')
                THEN json_extract(list_text, '$[*]') END AS entries,
           {_integer("f[3]")} AS id, {iso_date("f[7]")} AS release_date, {_integer("f[8]")} AS revenue
    FROM movie_fields
),
movie_lines AS (
    SELECT *, CASE
        WHEN f IS NULL THEN 'shape'
        WHEN f[2] IS NOT NULL AND (entries IS NULL OR len(entries) > len(list_filter(entries,
            lambda e: json_type(e, '$.id') LIKE '%BIGINT' AND json_type(e, '$.name') = 'VARCHAR'))) THEN 'genres'
        WHEN f[3] IS NOT NULL AND id IS NULL THEN 'id'
        WHEN f[7] IS NOT NULL AND release_date IS NULL THEN 'release_date'
        WHEN f[8] IS NOT NULL AND revenue IS NULL THEN 'revenue' END AS reason
    FROM movie_values
)"""

_RATING_LINES = rf"""
rating_fields AS ({_split_csv_sql("rating_csv", 4)}),
rating_lines AS (
    SELECT *, {_integer("f[1]")} AS user_id, {_integer("f[2]")} AS movie_id, {_integer("f[4]")} AS epoch_time, CASE
        WHEN f IS NULL THEN 'shape'
        WHEN f[1] IS NOT NULL AND user_id IS NULL THEN 'userId'
        WHEN f[2] IS NOT NULL AND movie_id IS NULL THEN 'movieId'
        WHEN NOT regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]+)?|NaN') THEN 'rating'
        WHEN f[4] IS NOT NULL AND epoch_time IS NULL THEN 'timestamp' END AS reason
    FROM rating_fields
)"""

SOURCE_MOVIES = f"""
WITH {_MOVIE_LINES}
SELECT line_no, id, f[5] AS original_title, f[4] AS original_language,
       CASE WHEN entries IS NOT NULL THEN coalesce(
           array_to_string(list_transform(entries, lambda e: (e ->> 'id') || ':' || (e ->> 'name')), '|'), '')
       END AS genres,
       f[6] AS overview, release_date, revenue
FROM movie_lines WHERE reason IS NULL
"""

SOURCE_GENRES = f"""
WITH {_MOVIE_LINES}
SELECT DISTINCT (e ->> 'id')::BIGINT AS id, e ->> 'name' AS name
FROM (SELECT unnest(entries) AS e FROM movie_lines WHERE reason IS NULL)
"""

VALID_SOURCE_RATINGS = f"""
WITH {_RATING_LINES}
SELECT line_no, user_id, movie_id, try_cast(nullif(f[3], 'NaN') AS DOUBLE) AS rating, epoch_time
FROM rating_lines WHERE reason IS NULL
"""

SOURCE_RATINGS = f"SELECT DISTINCT * EXCLUDE (line_no) FROM ({VALID_SOURCE_RATINGS})"

REJECTED_LINES = f"""
WITH {_MOVIE_LINES}, {_RATING_LINES}
SELECT 'movies' AS dataset, line_no, reason, csv_line FROM movie_lines WHERE reason IS NOT NULL
UNION ALL
SELECT 'ratings', line_no, reason, csv_line FROM rating_lines WHERE reason IS NOT NULL
"""
