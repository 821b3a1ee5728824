WITH logged AS (SELECT DISTINCT * FROM audit_log)
SELECT date_trunc('month', timestamp AT TIME ZONE 'UTC')::DATE AS month, event_type, count(*) AS event_count,
    count(DISTINCT case_id) AS unique_cases, count(DISTINCT actor) AS unique_actors
FROM logged WHERE timestamp >= TIMESTAMPTZ '2025-09-30 18:00:00+00'
GROUP BY 1, 2 ORDER BY month DESC, event_count DESC
