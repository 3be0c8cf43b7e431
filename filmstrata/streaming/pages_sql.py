"""DuckDB reference queries that compute the expected results for the fetch stream tests."""

from filmstrata.plans.extract_sql import RECORDS, RUN_MANIFESTS

INGEST_COUNTS = f"""
SELECT run_id, endpoint, page_count, records_valid, records_invalid
FROM ({RUN_MANIFESTS})
JOIN (WITH {RECORDS} SELECT run_id, endpoint, count(*) AS page_count FROM counted GROUP BY ALL) USING (run_id, endpoint)
"""

FETCH_HEALTH = """
SELECT endpoint, time_bucket(INTERVAL 5 MINUTES, fetched_at) - to_minutes(back) AS window_start,
       count(*) AS fetch_count,
       count(*) FILTER (http_status IN (429, 500, 502, 503, 504)) AS retryable_count,
       count(*) FILTER (http_status IS NULL) AS timeout_count,
       count(*) FILTER (http_status IS DISTINCT FROM 200) / count(*) AS failure_share
FROM api_pages, (VALUES (0), (5)) AS slides(back) GROUP BY ALL
"""
