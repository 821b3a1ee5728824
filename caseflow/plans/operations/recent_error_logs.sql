SELECT log_id, service, row_number() OVER (PARTITION BY service ORDER BY logged_at DESC, log_id DESC)::INT AS position,
    logged_at, severity, http_status, payload
FROM (SELECT DISTINCT * FROM service_logs)
WHERE (upper(severity) IN ('ERROR', 'CRITICAL') OR http_status >= 500)
    AND logged_at > TIMESTAMPTZ '2025-12-30 17:50:00+00' AND logged_at <= TIMESTAMPTZ '2025-12-30 18:00:00+00'
QUALIFY position <= 50
