"""Brute-force DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

REPEATED_PASSAGES = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM words WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), repeats AS (
    SELECT row_no, word, place, count(passage) OVER (PARTITION BY passage) > 1 AS is_repeated FROM windows
), verdicts AS (
    SELECT *, bool_or(is_repeated) OVER (PARTITION BY row_no ORDER BY place ROWS 34 PRECEDING) AS is_removed
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM texts LEFT JOIN verdicts USING (row_no) GROUP BY row_no, doc_id
"""

DEDUPLICATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT doc_id, place, row_number() OVER (PARTITION BY line ORDER BY doc_id, place) > 1 AS is_covered
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
), verdicts AS (
    SELECT doc_id, place, line, coalesce(
        last_value(is_covered IGNORE NULLS) OVER (PARTITION BY doc_id ORDER BY place)
        AND last_value(is_covered IGNORE NULLS) OVER (PARTITION BY doc_id ORDER BY place DESC), false) AS is_removed
    FROM lines LEFT JOIN filled USING (doc_id, place)
)
SELECT doc_id,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_removed), '') END AS text,
       count(line) AS n_lines, count(*) FILTER (is_removed) AS n_removed_lines
FROM documents LEFT JOIN verdicts USING (doc_id) GROUP BY doc_id
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), linked AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END
        AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to,
       NULL::VARCHAR AS problem
FROM linked
"""
