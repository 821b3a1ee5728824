WITH logged AS (SELECT DISTINCT * FROM audit_log),
windowed AS (
    SELECT ip_address, time_bucket(INTERVAL 5 MINUTE, timestamp) - to_minutes(5 * unnest(range(12))) AS window_start
    FROM logged WHERE event_type = 'CASE_CREATED' AND ip_address IS NOT NULL
)
SELECT ip_address, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS case_count
FROM windowed GROUP BY ALL HAVING case_count > 5
