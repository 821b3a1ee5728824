WITH logged AS (SELECT DISTINCT * FROM audit_log)
SELECT case_id, actor, row_number() OVER (PARTITION BY case_id ORDER BY max(timestamp) DESC, actor) AS recency,
    count(*) AS accesses, min(timestamp) AS first_at, max(timestamp) AS last_at,
    last(event_type ORDER BY timestamp, event_id) AS last_event_type,
    last(ip_address ORDER BY timestamp, event_id) AS last_ip_address
FROM logged WHERE case_id IS NOT NULL GROUP BY 1, 2
