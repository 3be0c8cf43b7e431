"""DuckDB reference queries used to test change detection between snapshots."""

from filmstrata.plans.clean_sql import COMPLETE_RATING, SILVER

_TRACKED_COLUMNS = ["title", "release_date", "original_language", "overview", "revenue"]
_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN a.{name} IS DISTINCT FROM b.{name} THEN '{name}' END"
    for name in _TRACKED_COLUMNS
)
_NUMBERED_MOVIES = """
states AS (SELECT snapshot_no, m.* EXCLUDE (snapshot_date) FROM silver_movie m JOIN snapshots USING (snapshot_date))"""
_SNAPSHOT_PAIR_CTES = """
earlier AS (SELECT * REPLACE (snapshot_no + 1 AS snapshot_no), true AS present FROM states),
later AS (SELECT *, true AS present FROM states WHERE snapshot_no > 1)"""
_CHANGE_TYPE = "CASE WHEN a.present IS NULL THEN 'inserted' WHEN b.present IS NULL THEN 'deleted' ELSE 'updated' END"

MOVIE_CHANGES = f"""
WITH {SILVER}, {_NUMBERED_MOVIES}, {_SNAPSHOT_PAIR_CTES}
SELECT snapshot_date, id, {_CHANGE_TYPE} AS change,
       CASE WHEN change = 'updated' THEN concat_ws(',', {_CHANGED_COLUMNS}) END AS changed_columns
FROM earlier a FULL JOIN later b USING (snapshot_no, id) JOIN snapshots USING (snapshot_no)
WHERE changed_columns IS DISTINCT FROM ''
"""

RATING_CHANGES = f"""
WITH {SILVER}, states AS (
    SELECT snapshot_no, user_id, movie_id, rating, rated_at FROM bronze_ratings JOIN snapshots USING (run_id)
    WHERE {COMPLETE_RATING}
    QUALIFY row_number() OVER (PARTITION BY run_id, user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1
), {_SNAPSHOT_PAIR_CTES}
SELECT snapshot_date, user_id, movie_id, {_CHANGE_TYPE} AS change,
       a.rating AS old_rating, a.rated_at AS old_rated_at, b.rating AS new_rating, b.rated_at AS new_rated_at
FROM earlier a FULL JOIN later b USING (snapshot_no, user_id, movie_id) JOIN snapshots USING (snapshot_no)
WHERE a.rating IS DISTINCT FROM b.rating OR a.rated_at IS DISTINCT FROM b.rated_at
"""

MOVIE_VERSIONS = f"""
WITH {SILVER}, {_NUMBERED_MOVIES}, stretches AS (
    SELECT id, {", ".join(_TRACKED_COLUMNS)}, stretch, min(snapshot_no) AS first_no, max(snapshot_no) AS last_no
    FROM (SELECT *, snapshot_no - row_number() OVER (PARTITION BY id, {", ".join(_TRACKED_COLUMNS)} ORDER BY snapshot_no)
                    AS stretch
          FROM states)
    GROUP BY ALL
)
SELECT id, {", ".join(_TRACKED_COLUMNS)}, f.snapshot_date AS valid_from, t.snapshot_date AS valid_to
FROM stretches JOIN snapshots f ON f.snapshot_no = first_no LEFT JOIN snapshots t ON t.snapshot_no = last_no + 1
"""

LATE_ARRIVALS = """
WITH runs AS (
    SELECT run_id, lag(started_at) OVER (ORDER BY run_id) AS previous_start
    FROM ingest_runs WHERE status IN ('success', 'partial')
),
firsts AS (
    SELECT rated_at, min(run_id) AS run_id FROM bronze_ratings SEMI JOIN runs USING (run_id)
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL GROUP BY user_id, movie_id, rated_at
)
SELECT run_id, count(rated_at) AS new_ratings, count(*) FILTER (rated_at < previous_start) AS late_ratings,
       max((epoch_us(previous_start) - epoch_us(rated_at)) // 1000000) FILTER (rated_at < previous_start)
           AS max_late_seconds
FROM runs LEFT JOIN firsts USING (run_id) WHERE previous_start IS NOT NULL GROUP BY run_id
"""
