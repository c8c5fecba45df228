"""DuckDB SQL reference implementations of the corpus queries, over views named after the tables."""

# Equivalent to `queries.contamination`, using a plain join on all word n-grams instead of an index.
CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark
),
worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
items AS (
    SELECT item_id, words, least(len(words), 10) AS width FROM worded WHERE doc_id IS NULL AND len(words) > 0
),
sized AS (
    SELECT doc_id, item_id, words, unnest((SELECT list(DISTINCT width) FROM items)) AS width
    FROM worded WHERE doc_id IS NOT NULL
    UNION ALL
    SELECT NULL, item_id, words, width FROM items
),
phrases AS (
    SELECT doc_id, item_id, width, unnest(starts) AS start,
        unnest([words[place:place + width - 1] FOR place IN starts]) AS phrase
    FROM (SELECT *, range(1, len(words) - width + 2) AS starts FROM sized)
),
hits AS (
    SELECT found.doc_id, sought.item_id, unnest(range(found.start, found.start + found.width)) AS place
    FROM phrases AS found JOIN phrases AS sought USING (phrase)
    WHERE found.doc_id IS NOT NULL AND sought.doc_id IS NULL
),
totals AS (
    SELECT doc_id, count(DISTINCT place) AS places, count(DISTINCT item_id) AS items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, places IS NOT NULL AS contaminated
FROM worded LEFT JOIN totals USING (doc_id)
WHERE doc_id IS NOT NULL
"""
