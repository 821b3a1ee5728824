SELECT actor, count(DISTINCT event_id) AS export_count FROM audit_log
WHERE event_type = 'CASE_EXPORTED' AND timestamp > TIMESTAMPTZ '2025-12-30 17:00:00+00'
GROUP BY 1 HAVING export_count > 100
