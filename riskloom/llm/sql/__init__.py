"""DuckDB SQL reference implementations of the corpus queries, used to verify results in tests."""

WARC_ROUND_TRIP = """
    WITH payloads AS (
        SELECT page_id, coalesce(html, '') AS payload,
            unhex(sha1(payload))::BITSTRING::VARCHAR AS bits
        FROM pages
    ), firsts AS (
        SELECT *, min(page_id) OVER (PARTITION BY payload) AS first_id FROM payloads
    )
    SELECT page_id,
        strlen(payload) AS payload_bytes,
        array_to_string(
            ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[5 * n + 1:5 * n + 5])::INT + 1]
                FOR n IN range(32)], '') AS payload_digest,
        if(page_id = first_id, 'response', 'revisit') AS record_type,
        nullif(first_id, page_id) AS refers_to,
        NULL::VARCHAR AS error
    FROM firsts
"""

NEAR_COPY_COMPONENTS = r"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ), placed AS (
        SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place,
            unnest(words) AS word
        FROM worded
    ), shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
        FROM placed
        QUALIFY place <= greatest(n_words - 3, 1)
    ), sizes AS (
        SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
    ), shared AS (
        SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
        FROM shingles a JOIN shingles b USING (shingle)
        GROUP BY ALL
    ), links AS MATERIALIZED (
        SELECT a, b
        FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * shared.n >= 80 * (x.n + y.n - shared.n)
    ), reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION
        SELECT doc_id, b FROM reached JOIN links ON other = a
    )
    SELECT doc_id, coalesce(n, 0) AS n_shingles, min(other) AS component_id,
        min(other) = doc_id AS kept
    FROM reached LEFT JOIN sizes USING (doc_id)
    GROUP BY doc_id, n
"""
