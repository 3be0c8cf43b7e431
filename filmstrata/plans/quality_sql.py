"""DuckDB reference queries for the data quality reports, used as test oracles."""

from filmstrata.plans.clean_sql import SILVER
from filmstrata.plans.prepare_sql import SOURCE_RATINGS, iso_date

_ROW_RULES = [
    ("genres", "name", "not_null", "name IS NULL"),
    ("genres", "name", "max_length", "length(name) > 20"),
    ("movies", "title", "not_null", "title IS NULL"),
    ("movies", "title", "max_length", "length(title) > 200"),
    ("movies", "original_language", "max_length", "length(original_language) > 50"),
    ("ratings", "user_id", "not_null", "user_id IS NULL"),
    ("ratings", "movie_id", "not_null", "movie_id IS NULL"),
    ("ratings", "rating", "not_null", "rating IS NULL"),
    ("ratings", "rating", "range", "rating NOT BETWEEN 0 AND 5"),
    ("ratings", "rated_at", "not_null", "rated_at IS NULL"),
]

ROW_RULE_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT run_id, '{dataset}' AS dataset, '{column}' AS column_name, '{rule}' AS rule_name,
               count(*) AS rows_checked, count(*) FILTER ({violation_expr}) AS violations
        FROM bronze_{dataset} GROUP BY run_id"""
    for dataset, column, rule, violation_expr in _ROW_RULES
)

_KEYS_AND_VALUES = [
    ("genres", "id::VARCHAR", "name"),
    (
        "movies",
        "id::VARCHAR",
        "title, release_date, original_language, overview, revenue, genres",
    ),
    ("ratings", "user_id || ':' || movie_id", "rating, rated_at"),
]

DUPLICATE_PRIMARY_KEYS = " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, run_id, {key_expr} AS row_key, count(*) AS row_count,
               count(DISTINCT row({value_columns})) AS version_count
        FROM bronze_{dataset} WHERE row_key IS NOT NULL GROUP BY run_id, row_key HAVING count(*) > 1"""
    for dataset, key_expr, value_columns in _KEYS_AND_VALUES
)

UNIQUE_VIOLATIONS = f"""
WITH {SILVER}, merged AS (
    SELECT snapshot_date, id, title, release_date, 'batch' AS origin FROM silver_movie
    UNION ALL
    SELECT snapshot_date, id, title, release_date, 'stored'
    FROM (FROM dim_movie, (SELECT DISTINCT snapshot_date FROM silver_movie))
    ANTI JOIN silver_movie USING (snapshot_date, id)
)
SELECT *, count(*) OVER (PARTITION BY snapshot_date, title, release_date) AS group_size
FROM merged WHERE title IS NOT NULL AND release_date IS NOT NULL QUALIFY group_size > 1
"""

MISSING_PARENT_KEYS = """
SELECT run_id, 'rating_movie' AS relation, id AS missing_id, count(*) AS child_rows
FROM (SELECT run_id, movie_id AS id FROM bronze_ratings WHERE movie_id IS NOT NULL)
ANTI JOIN bronze_movies USING (run_id, id) ANTI JOIN dim_movie USING (id) GROUP BY ALL
UNION ALL
SELECT run_id, 'movie_genre', id, count(DISTINCT seq)
FROM (SELECT run_id, seq, genre.id AS id FROM (SELECT run_id, seq, unnest(genres) AS genre FROM bronze_movies))
ANTI JOIN bronze_genres USING (run_id, id) ANTI JOIN dim_genre USING (id) WHERE id IS NOT NULL GROUP BY ALL
"""

_WAREHOUSE_CONSTRAINTS = {
    "dim_genre": {
        "primary_key(id)": "id IS NULL OR count(*) OVER (PARTITION BY id) > 1",
        "unique(name)": "count(name) OVER (PARTITION BY name) > 1",
        "not_null(name)": "name IS NULL",
        "max_length(name)": "length(name) > 20",
    },
    "dim_movie": {
        "primary_key(id)": "id IS NULL OR count(*) OVER (PARTITION BY id) > 1",
        "unique(title release_date)": "count(title || release_date) OVER (PARTITION BY title, release_date) > 1",
        "not_null(title)": "title IS NULL",
        "max_length(title)": "length(title) > 200",
        "max_length(original_language)": "length(original_language) > 50",
    },
    "bridge_movie_genre": {
        "primary_key(movie_id genre_id)": "count(movie_id & genre_id) OVER (PARTITION BY movie_id, genre_id) <> 1",
        "not_null(movie_id)": "movie_id IS NULL",
        "not_null(genre_id)": "genre_id IS NULL",
        "foreign_key(movie_id)": "movie_id NOT IN (SELECT id FROM dim_movie WHERE id IS NOT NULL)",
        "foreign_key(genre_id)": "genre_id NOT IN (SELECT id FROM dim_genre WHERE id IS NOT NULL)",
    },
    "fact_rating": {
        "primary_key(user_id movie_id)": "count(user_id & movie_id) OVER (PARTITION BY user_id, movie_id) <> 1",
        **{
            f"not_null({name})": f"{name} IS NULL"
            for name in ("user_id", "movie_id", "rating", "rated_at")
        },
        "range(rating)": "rating NOT BETWEEN 0 AND 5",
        "foreign_key(movie_id)": "movie_id NOT IN (SELECT id FROM dim_movie WHERE id IS NOT NULL)",
    },
}

STORED_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) FILTER (broken) AS violations
        FROM (SELECT {violation_expr} AS broken FROM {table})"""
    for table, rules in _WAREHOUSE_CONSTRAINTS.items()
    for rule, violation_expr in rules.items()
)

EXTERNAL_VIOLATIONS = f"""
WITH dim_genre AS (FROM external_dim_genre), dim_movie AS (FROM external_dim_movie),
     fact_rating AS (FROM external_fact_rating)
{STORED_VIOLATIONS}
"""

_PLAIN_COLUMNS = {
    "genres": ["id", "name"],
    "movies": [
        "id",
        "title",
        "release_date",
        "original_language",
        "overview",
        "revenue",
    ],
    "ratings": ["user_id", "movie_id", "rating", "rated_at"],
}

COLUMN_PROFILES = " UNION ALL ".join(
    f"""SELECT run_id, '{dataset}' AS dataset, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
               max(CASE WHEN typeof({column}) = 'VARCHAR' THEN length({column}::VARCHAR) END)::INT AS max_length
        FROM bronze_{dataset} GROUP BY run_id"""
    for dataset, columns in _PLAIN_COLUMNS.items()
    for column in columns
)

RECONCILED_RATINGS = f"""
WITH source AS (
    SELECT * FROM ({SOURCE_RATINGS}) WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY epoch_time DESC, rating DESC) = 1
)
SELECT movie_id, count(*) FILTER (abs(s.rating - f.rating) < 0.000001) AS matching,
       count(*) FILTER (abs(s.rating - f.rating) >= 0.000001) AS differing,
       count(*) FILTER (f.rating IS NULL) AS only_source, count(*) FILTER (s.rating IS NULL) AS only_warehouse
FROM source s FULL JOIN fact_rating f USING (user_id, movie_id) GROUP BY ALL
"""


def lower_ascii(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


DUPLICATE_CLUSTERS = f"""
WITH RECURSIVE sightings AS (
    SELECT DISTINCT id, regexp_replace({lower_ascii("trim(title, ' ')")}, ' +', ' ', 'g') AS folded,
           {iso_date("release_date")} AS released
    FROM bronze_movies
),
links AS (
    SELECT DISTINCT a.id, b.id AS other FROM sightings a JOIN sightings b USING (folded, released)
    WHERE a.id <> b.id AND folded <> ''
),
reach AS (FROM links UNION SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other)
SELECT id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY id
"""
