SELECT actor, count(DISTINCT event_id) AS reviews FROM audit_log
WHERE event_type = 'REVIEW_COMPLETED' AND (timestamp AT TIME ZONE 'UTC')::DATE = DATE '2025-12-30'
GROUP BY 1 ORDER BY reviews DESC
