WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT row_id, is_item, id, width,
           unnest([{'start': i, 'passage': array_to_string(words[i:i + width - 1], ' ')}
                   FOR i IN range(1, len(words) - width + 2)], recursive := true)
    FROM texts JOIN widths ON NOT is_item OR width = least(len(words), 10)
), hit_words AS (
    SELECT d.row_id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.width)) AS word
    FROM windows d JOIN windows i USING (passage)
    WHERE i.is_item AND NOT d.is_item
), hits AS (
    SELECT row_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words GROUP BY row_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_id)
WHERE NOT is_item
