SELECT ip_address, count(DISTINCT event_id) AS case_count FROM audit_log
WHERE event_type = 'CASE_CREATED' AND ip_address IS NOT NULL AND timestamp > TIMESTAMPTZ '2025-12-30 17:00:00+00'
GROUP BY 1 HAVING case_count > 5 ORDER BY case_count DESC
