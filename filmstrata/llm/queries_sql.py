"""DuckDB SQL reference implementations of the corpus queries whose results are fully deterministic."""

EXACT_COPY_GROUPS = r"""
WITH bare AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
           regexp_replace(coalesce(text, ''), '[ \x09-\x0D]', '', 'g') AS key
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best AS keep_id, count(*) OVER (PARTITION BY key) AS group_size,
       row_number() OVER best = 1 AS kept, sha256(key) AS text_sha256
FROM bare WINDOW best AS (PARTITION BY key ORDER BY size DESC, doc_id)
"""

NEAR_COPY_COMPONENTS = r"""
WITH RECURSIVE tokens AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^ \x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM tokens WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.size + b.size - shared)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id,
       (SELECT count(*) FROM links WHERE one = doc_id) AS n_links, min(reached) = doc_id AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, size
"""

TEXTS_WITHOUT_SHARED_LINES = r"""
WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
        FROM (SELECT doc_id, source, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
    )
), spread AS (
    SELECT bare, bare <> '' AND count(*) >= 5 AS is_shared FROM (SELECT DISTINCT bare, source FROM lines) GROUP BY bare
)
SELECT doc_id, source, coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT is_shared), '') AS text,
       count(*) AS n_lines, count(*) FILTER (is_shared) AS n_removed
FROM lines JOIN spread USING (bare) GROUP BY doc_id, source
"""
