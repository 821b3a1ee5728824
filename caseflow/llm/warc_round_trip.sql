WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       -- Five hexadecimal digits make four digits of base 32.
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ((('0x' || substr(digest, 1 + 5 * (i // 4), 5))::BIGINT >> (15 - 5 * (i % 4))) & 31)]
           FOR i IN range(32)
       ], '') AS payload_digest,
       CASE WHEN page_id IS DISTINCT FROM original THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN page_id IS DISTINCT FROM original THEN original END AS refers_to
FROM payloads
