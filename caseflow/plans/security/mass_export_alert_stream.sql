WITH logged AS (SELECT DISTINCT * FROM audit_log),
windowed AS (
    SELECT actor, timestamp, time_bucket(INTERVAL 5 MINUTE, timestamp) - to_minutes(5 * unnest(range(12)))
        AS window_start
    FROM logged WHERE event_type = 'CASE_EXPORTED'
)
SELECT actor, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS export_count,
    min(timestamp) AS first_at, max(timestamp) AS last_at
FROM windowed GROUP BY ALL HAVING export_count > 100
