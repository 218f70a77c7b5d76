"""DuckDB SQL reference queries for the model-independent outputs of the predefined pipelines."""

import string

_TEXT_SQL = "coalesce(text, '')"
_WORD_PATTERN_SQL = r"'[^\x20\x09-\x0D]+'"
_LOWERCASE_TEXT_SQL = (
    f"translate({_TEXT_SQL}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)

EXACT_COPIES = rf"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = keep_id AS kept, text_sha256
FROM (
    SELECT doc_id, sha256(regexp_replace({_TEXT_SQL}, '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents)
WINDOW same AS (PARTITION BY text_sha256)"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY payload) AS last
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    IF(payload_bytes >= 1000 AND page_id < last, 'revisit', 'response') AS record_type,
    IF(record_type = 'revisit', last, NULL) AS refers_to
FROM payloads"""

SIMILAR_DOCUMENTS = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN_SQL}) AS words FROM documents),
spelled AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts),
shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word) OVER own, lead(word, 2) OVER own) AS shingle
    FROM spelled WINDOW own AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)),
sizes AS (SELECT doc_id, count(shingle) n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY 1),
links AS MATERIALIZED (
    SELECT a, b FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
        FROM shingles x JOIN shingles y USING (shingle) WHERE a <> b GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 90 * (x.n + y.n - common)),
reached AS (
    SELECT doc_id, doc_id AS other FROM sizes
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n"""
