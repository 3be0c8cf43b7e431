"""DuckDB reference SQL for the extract stage, used to compute expected test results.

DuckDB parses fractional JSON numbers as doubles and keeps the first occurrence of a duplicate key.
Records affected by either behavior are tested against a pure Python validator instead.
"""

RECORDS = """
counted AS (
    SELECT *, json_extract(body, '$.data[*]') AS elements FROM (
        SELECT * FROM api_pages
        WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body, '$.data') = 'ARRAY' END
        QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY run_id, endpoint, shard, page_offset))
),
records AS (
    SELECT fetch_id, (generate_subscripts(elements, 1) - 1)::INT AS page_position, run_id, endpoint, shard,
           page_offset, fetched_at, coalesce(unnest(elements), 'null'::JSON) AS r
    FROM counted
)"""


def _json_type(record: str, key: str) -> str:
    return f"json_type({record}, '$.{key}')"


def _json_text(record: str, key: str) -> str:
    return f"json_extract_string({record}, '$.{key}')"


def _integer(record: str, key: str) -> str:
    text = _json_text(record, key)
    return rf"""(CASE WHEN {_json_type(record, key)} = 'BOOLEAN' THEN ({text} = 'true')::BIGINT
        ELSE try_cast(regexp_extract({text}, '^ *([+-]?[0-9]+)(\.0+)? *$', 1) AS BIGINT) END)"""


def _string(record: str, key: str) -> str:
    return f"(CASE WHEN {_json_type(record, key)} = 'VARCHAR' THEN {_json_text(record, key)} END)"


def _error(
    record: str,
    key: str,
    value: str,
    rules: str = "",
    optional: bool = False,
    prefix: str = "''",
) -> str:
    json_type = _json_type(record, key)
    missing_case = (
        f"coalesce({json_type}, 'NULL') = 'NULL' THEN NULL"
        if optional
        else f"{json_type} IS NULL THEN 'missing'"
    )
    error = f"CASE WHEN {missing_case} WHEN {value} IS NULL THEN 'wrong_type' {rules.format(value)} END"
    return f"{{'field_path': {prefix} || '{key}', 'error': {error}}}"


def _errors(
    record: str, field_errors: list[str], path: str = "'record'", nested: str = "[]"
) -> str:
    return f"""CASE WHEN json_type({record}) = 'OBJECT'
        THEN list_filter([{", ".join(field_errors)}], lambda e: e.error IS NOT NULL) || {nested}
        ELSE [{{'field_path': {path}, 'error': 'wrong_type'}}] END"""


_POSITIVE_RULE = "WHEN {0} <= 0 THEN 'greater_than'"


def _length_rules(min_length: int, max_length: int) -> str:
    return f"""WHEN length({{0}}) < {min_length} THEN 'string_too_short'
        WHEN length({{0}}) > {max_length} THEN 'string_too_long'"""


def _genre_errors(record: str, path: str = "'record'", prefix: str = "''") -> str:
    field_errors = [
        _error(record, "id", _integer(record, "id"), _POSITIVE_RULE, prefix=prefix),
        _error(
            record, "name", _string(record, "name"), _length_rules(1, 20), prefix=prefix
        ),
    ]
    return _errors(record, field_errors, path)


_MOVIE_FIELDS = [
    _error("r", "id", "id", _POSITIVE_RULE),
    _error("r", "title", "title", _length_rules(1, 200)),
    _error("r", "release_date", "release_date", optional=True),
    _error(
        "r",
        "original_language",
        "original_language",
        _length_rules(0, 50),
        optional=True,
    ),
    _error("r", "overview", "overview", optional=True),
    _error(
        "r",
        "revenue",
        "revenue",
        "WHEN {0} < 0 THEN 'greater_than_equal'",
        optional=True,
    ),
    _error("r", "genres", "entries"),
]
_ENTRY_ERRORS = _genre_errors(
    "g", "'genres.' || (i - 1)", "'genres.' || (i - 1) || '.'"
)
_MOVIE_ERRORS = _errors(
    "r",
    _MOVIE_FIELDS,
    nested=f"coalesce(flatten(list_transform(entries, lambda g, i: {_ENTRY_ERRORS})), [])",
)

_RATING_RULES = """WHEN {0} % 0.1 <> 0 OR abs({0}) >= 10 THEN 'decimal_digits'
    WHEN {0} < 0 THEN 'greater_than_equal' WHEN {0} > 5 THEN 'less_than_equal'"""
_RATING_FIELDS = [
    _error("r", "user_id", "user_id", _POSITIVE_RULE),
    _error("r", "movie_id", "movie_id", _POSITIVE_RULE),
    _error("r", "rating", "stars", _RATING_RULES),
    _error("r", "timestamp", "rated_at"),
]


def _decimal(key: str) -> str:
    text = _json_text("r", key)
    return rf"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+(\.[0-9]+)?') THEN try_cast({text} AS DECIMAL(30, 9)) END"


VALIDATED_RECORDS = rf"""{RECORDS},
genres AS (
    SELECT *, {_integer("r", "id")} AS id, {_string("r", "name")} AS name, {_genre_errors("r")} AS errors
    FROM records WHERE endpoint = '/api/v1/genres'
),
movie_values AS (
    SELECT *, {_integer("r", "id")} AS id, {_string("r", "title")} AS title,
           try_strptime(regexp_extract({_string("r", "release_date")},
               '(?i)^(?:mon|tue|wed|thu|fri|sat|sun), (\d\d? [a-z]{{3}} \d{{4}} \d\d:\d\d:\d\d) gmt$', 1),
               '%d %b %Y %H:%M:%S')::DATE AS release_date,
           {_string("r", "original_language")} AS original_language, {_string("r", "overview")} AS overview,
           {_integer("r", "revenue")} AS revenue,
           CASE WHEN {_json_type("r", "genres")} = 'ARRAY' THEN json_extract(r, '$.genres[*]') END AS entries
    FROM records WHERE endpoint = '/api/v1/movies'
),
movies AS (SELECT *, {_MOVIE_ERRORS} AS errors FROM movie_values),
rating_parts AS (
    SELECT *, {_integer("r", "user_id")} AS user_id, {_integer("r", "movie_id")} AS movie_id,
           {_decimal("rating")} AS stars, {_decimal("timestamp")} AS epoch,
           regexp_extract({_string("r", "timestamp")},
               '^(\d{{4}}-\d\d-\d\d)(?:[T ](\d\d:\d\d)(:\d\d(?:\.\d+)?)?(?:Z|([+-])(\d\d):(\d\d))?)?$',
               ['date', 'clock', 'seconds', 'sign', 'hours', 'minutes']) AS iso
    FROM records WHERE endpoint = '/api/v1/ratings'
),
rating_values AS (
    SELECT *, coalesce(
               floor(epoch * if(abs(epoch) <= 20000000000, 1000000, 1000))::HUGEINT,
               epoch_us(try_cast(trim(iso.date || ' ' || iso.clock || iso.seconds[:10]) AS TIMESTAMP))
                   - coalesce(try_cast(iso.sign || iso.hours AS BIGINT) * 60
                              + try_cast(iso.sign || iso.minutes AS BIGINT), 0) * 60000000) AS micros,
           CASE WHEN micros BETWEEN -62135596800000000 AND 253402300799999999
                THEN make_timestamp(micros::BIGINT) END AS rated_at
    FROM rating_parts
),
ratings AS (
    SELECT *, try_cast(stars AS DECIMAL(2, 1)) AS rating, {_errors("r", _RATING_FIELDS)} AS errors FROM rating_values
)"""

UNEXPECTED_KEYS = """
unexpected AS (
    SELECT * FROM (SELECT *, unnest(list_distinct(json_keys(r))) AS field_name FROM records)
    WHERE NOT list_contains(CASE endpoint
        WHEN '/api/v1/genres' THEN ['id', 'name']
        WHEN '/api/v1/movies' THEN ['id', 'title', 'release_date', 'original_language', 'overview', 'revenue', 'genres']
        WHEN '/api/v1/ratings' THEN ['user_id', 'movie_id', 'rating', 'timestamp'] END, field_name)
)"""

PAGED_RECORDS = f"""
WITH {RECORDS}
SELECT fetch_id, page_position, run_id, endpoint, shard, page_offset,
       CASE WHEN json_type(r) = 'OBJECT' THEN len(list_distinct(json_keys(r)))::INT END AS field_count,
       r::VARCHAR AS record_json
FROM records
"""

VALID_GENRES = f"""
WITH {VALIDATED_RECORDS}
SELECT fetch_id, page_position, run_id, id, name FROM genres WHERE len(errors) = 0
"""

VALID_MOVIES = f"""
WITH {VALIDATED_RECORDS}
SELECT fetch_id, page_position, run_id, id, title, release_date, original_language, overview, revenue,
       coalesce(array_to_string(
           list_transform(entries, lambda g: {_integer("g", "id")} || ':' || {_string("g", "name")}), '|'
       ), '') AS genres
FROM movies WHERE len(errors) = 0
"""

VALID_RATINGS = f"""
WITH {VALIDATED_RECORDS}
SELECT fetch_id, page_position, run_id, user_id, movie_id, rating, rated_at FROM ratings WHERE len(errors) = 0
"""

INVALID_CATALOG_FIELDS = f"""
WITH {VALIDATED_RECORDS}, broken AS (
    SELECT fetch_id, page_position, endpoint, fetched_at, unnest(errors) AS e FROM genres
    UNION ALL SELECT fetch_id, page_position, endpoint, fetched_at, unnest(errors) FROM movies
)
SELECT fetch_id, page_position, e.field_path, endpoint, fetched_at AS retrieved_at, e.error FROM broken
"""

INVALID_RATING_FIELDS = f"""
WITH {VALIDATED_RECORDS}
SELECT fetch_id, page_position, e.field_path, fetched_at AS retrieved_at, e.error
FROM (SELECT fetch_id, page_position, fetched_at, unnest(errors) AS e FROM ratings)
"""

RUN_MANIFESTS = f"""
WITH {VALIDATED_RECORDS}, {UNEXPECTED_KEYS}, verdicts AS (
    SELECT run_id, endpoint, count(*) FILTER (len(errors) = 0) AS good, count(*) FILTER (len(errors) > 0) AS bad
    FROM (SELECT run_id, endpoint, errors FROM genres UNION ALL SELECT run_id, endpoint, errors FROM movies
          UNION ALL SELECT run_id, endpoint, errors FROM ratings)
    GROUP BY ALL
),
activity AS (
    SELECT run_id, endpoint, min(fetched_at) AS started_at, max(fetched_at) AS finished_at,
           (min(min(fetched_at)) OVER (PARTITION BY run_id))::DATE AS snapshot_date,
           count(DISTINCT (shard, page_offset)) AS asked
    FROM api_pages GROUP BY run_id, endpoint
),
deliveries AS (SELECT run_id, endpoint, count(*) AS delivered FROM counted GROUP BY ALL),
drift AS (
    SELECT run_id, endpoint, string_agg(DISTINCT field_name, ',' ORDER BY field_name) AS names
    FROM unexpected GROUP BY ALL
)
SELECT run_id, split_part(endpoint, '/', 4) AS dataset, 'bronze' AS layer, endpoint, snapshot_date, started_at,
       finished_at,
       CASE WHEN coalesce(delivered, 0) < asked THEN 'failed' WHEN bad > 0 THEN 'partial' ELSE 'success' END AS status,
       coalesce(good, 0) AS records_valid, coalesce(bad, 0) AS records_invalid,
       coalesce(names, '') AS unexpected_fields, 1 AS schema_version
FROM activity LEFT JOIN verdicts USING (run_id, endpoint) LEFT JOIN deliveries USING (run_id, endpoint)
     LEFT JOIN drift USING (run_id, endpoint)
WHERE endpoint IN ('/api/v1/genres', '/api/v1/movies', '/api/v1/ratings')
"""
