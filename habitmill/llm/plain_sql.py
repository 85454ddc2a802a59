"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

from __future__ import annotations


def _substring_dedup_sql(window_words: int) -> str:
    return rf"""
        WITH split AS (
            SELECT row_number() OVER () AS copy, doc_id,
                   regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
            FROM documents
        ), words AS MATERIALIZED (
            SELECT copy, doc_id, len(words) AS n_words, unnest(range(len(words) + 1)) AS place,
                   unnest(words) AS word
            FROM split
        ), windows AS (
            SELECT *, string_agg(word, ' ') OVER (
                PARTITION BY copy ORDER BY place ROWS BETWEEN CURRENT ROW AND {window_words - 1} FOLLOWING
            ) AS phrase
            FROM words
        ), judged AS (
            SELECT *, place + {window_words} <= n_words
                AND rank() OVER (PARTITION BY phrase ORDER BY doc_id NULLS LAST, place) > 1 AS later
            FROM windows
        ), covered AS (
            SELECT *, bool_or(later) OVER (
                PARTITION BY copy ORDER BY place ROWS {window_words - 1} PRECEDING
            ) AS removed
            FROM judged
        )
        SELECT doc_id, n_words, count_if(removed)::BIGINT AS n_removed,
               sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
                   AS kept_sha256
        FROM covered
        GROUP BY copy, doc_id, n_words
    """


SUBSTRING_DEDUP = _substring_dedup_sql(20)

SUFFIX_ARRAY_DEDUP = _substring_dedup_sql(50)

WARC_ROUND_TRIP = """
    WITH payloads AS (
        SELECT page_id, coalesce(html, '') AS payload FROM pages
    ), judged AS (
        SELECT *, CASE WHEN strlen(payload) >= 1000
            THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
        FROM payloads
    )
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
    FROM judged
"""
