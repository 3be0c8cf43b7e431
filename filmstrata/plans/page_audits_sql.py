"""DuckDB reference queries for the API page audits, used as test oracles."""

from filmstrata.plans.extract_sql import VALIDATED_RECORDS, RECORDS, UNEXPECTED_KEYS

SCHEMA_DRIFT = f"""
WITH {RECORDS}, {UNEXPECTED_KEYS}
SELECT run_id, endpoint, field_name, count(*) AS record_count, min(fetched_at) AS first_seen_at
FROM unexpected GROUP BY ALL
"""

PAGE_COMPLETENESS = f"""
WITH {RECORDS}, pages AS (
    SELECT run_id, endpoint, shard, len(elements) AS size,
           CASE WHEN json_type(body, '$.pagination.total') LIKE '%BIGINT'
                THEN try_cast(body ->> '$.pagination.total' AS BIGINT) END AS total
    FROM (SELECT DISTINCT run_id, endpoint, shard, page_offset FROM api_pages)
    LEFT JOIN counted USING (run_id, endpoint, shard, page_offset)
)
SELECT run_id, endpoint, shard, count(size) AS pages_delivered, count(*) - count(size) AS pages_failed,
       coalesce(sum(size), 0)::BIGINT AS records_received, min(total) AS total_min, max(total) AS total_max,
       CASE WHEN total_min IS NULL THEN 'unknown' WHEN total_min <> total_max THEN 'unstable'
            WHEN records_received < total_min THEN 'short' WHEN records_received > total_min THEN 'excess'
            ELSE 'complete' END AS verdict
FROM pages GROUP BY run_id, endpoint, shard
"""

RESUME_PLAN = f"""
WITH RECURSIVE {RECORDS}, pages AS (
    SELECT run_id, endpoint, shard, page_offset, len(elements) AS size,
           try_cast(regexp_extract(next_link, '[?&]offset=([0-9]{{1,18}})([^0-9]|$)', 1) AS BIGINT) AS link
    FROM counted
),
reached AS (
    SELECT * FROM pages WHERE page_offset = 0
    UNION ALL
    SELECT p.* FROM reached r JOIN pages p
      ON (p.run_id, p.endpoint, p.shard, p.page_offset) = (r.run_id, r.endpoint, r.shard, r.link)
    WHERE r.link > r.page_offset
),
walks AS (
    SELECT run_id, endpoint, shard, count(size) AS pages_reached, coalesce(sum(size), 0)::BIGINT AS records_reached,
           max(page_offset) AS last_offset, arg_max_null(link, page_offset) AS last_link
    FROM (SELECT DISTINCT run_id, endpoint, shard FROM api_pages) LEFT JOIN reached USING (run_id, endpoint, shard)
    GROUP BY ALL
)
SELECT run_id, endpoint, shard,
       CASE WHEN pages_reached = 0 THEN 'stopped' WHEN last_link IS NULL THEN 'complete'
            WHEN last_link <= last_offset THEN 'looping' ELSE 'stopped' END AS state,
       CASE WHEN state = 'stopped' THEN coalesce(last_link, 0) END AS resume_offset, pages_reached, records_reached
FROM walks
"""

QUARANTINED_MOVIE_IMPACT = f"""
WITH {VALIDATED_RECORDS}, lost AS (
    SELECT run_id, id AS movie_id, count(*) AS refused_records FROM movies WHERE id > 0
    GROUP BY run_id, id HAVING min(len(errors)) > 0
)
SELECT run_id, movie_id, refused_records, count(user_id) AS lost_ratings, count(DISTINCT user_id) AS lost_users
FROM lost LEFT JOIN (FROM ratings WHERE len(errors) = 0) USING (run_id, movie_id) GROUP BY ALL
"""

ERROR_RATES = f"""
WITH {VALIDATED_RECORDS}, outcomes AS (
    SELECT *, count(*) OVER (PARTITION BY run_id, endpoint) AS total FROM (
        SELECT run_id, endpoint, fetch_id, page_position, errors FROM genres
        UNION ALL SELECT run_id, endpoint, fetch_id, page_position, errors FROM movies
        UNION ALL SELECT run_id, endpoint, fetch_id, page_position, errors FROM ratings)
)
SELECT run_id, endpoint, regexp_replace(e.field_path, '[0-9]+', '*') AS field_path, e.error,
       count(DISTINCT (fetch_id, page_position)) AS record_count, record_count / max(total) AS record_share
FROM (SELECT *, unnest(errors) AS e FROM outcomes) GROUP BY 1, 2, 3, 4
"""

IRREGULAR_TRAVERSALS = f"""
WITH api_pages AS (FROM irregular_pages), {RECORDS},
pages AS (
    SELECT run_id, endpoint, shard, page_offset, counted.fetch_id IS NULL AS given_up, len(elements) AS records,
           CASE WHEN json_type(body, '$.pagination.total') LIKE '%BIGINT'
                THEN try_cast(body ->> '$.pagination.total' AS BIGINT) END AS total,
           try_cast(regexp_extract(next_link, '[?&]offset=([0-9]{{1,18}})([^0-9]|$)', 1) AS BIGINT) AS link,
           list(page_offset) OVER (PARTITION BY run_id, endpoint, shard) AS asked
    FROM (SELECT DISTINCT run_id, endpoint, shard, page_offset FROM api_pages)
         LEFT JOIN counted USING (run_id, endpoint, shard, page_offset)
),
totals AS (
    SELECT run_id, endpoint, shard, count(*) FILTER (given_up) AS given_up,
           coalesce(sum(records), 0)::BIGINT AS received, arg_max(total, page_offset) AS announced,
           min(page_offset) = 0
               AND count(*) FILTER (link <= page_offset OR NOT list_contains(asked, link)) = 0 AS links_up
    FROM pages GROUP BY ALL
)
SELECT * EXCLUDE (links_up), given_up = 0 AND coalesce(received = announced, links_up) AS is_whole FROM totals
"""
