"""DuckDB reference queries for the corpus jobs, using exact word and payload comparisons."""

from trendlearn.llm.corpus import ALPHANUMERIC_WORD_PATTERN, WORD_PATTERN

DEDUPLICATED_WORDS = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
), repeats AS (
    FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), covered AS (
    SELECT doc_id, unnest(range(place, place + 13)) AS place FROM repeats
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

_LOWERCASE_WORDS = f"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '{ALPHANUMERIC_WORD_PATTERN}')"""

BENCHMARK_HITS = f"""
WITH texts AS (
    SELECT doc_id, {_LOWERCASE_WORDS} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item, {_LOWERCASE_WORDS} AS words, least(len(words), 10) AS width
    FROM benchmark
), item_windows AS (
    SELECT item, width, words[place : place + width - 1] AS passage
    FROM items, unnest(range(1, len(words) - width + 2)) AS places(place)
    WHERE width > 0
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), ahead AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next_words
    FROM words
), windows AS (
    SELECT doc_id, place, next_words[1 : width] AS passage
    FROM ahead, (SELECT DISTINCT width FROM item_windows)
), covered AS (
    SELECT doc_id, item, unnest(range(place, place + width)) AS place
    FROM windows JOIN item_windows USING (passage)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM covered
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

ARCHIVE_INDEX = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), originals AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload) AS original,
        strlen(payload) >= 100 AND page_id > original AS revisits
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
    if(revisits, 'revisit', 'response') AS record_type, if(revisits, original, NULL) AS refers_to
FROM originals
"""
