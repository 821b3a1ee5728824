WITH hourly AS (
    SELECT service, time_bucket(INTERVAL 1 HOUR, logged_at) AS hour, count(http_status) AS requests,
        count(*) FILTER (http_status >= 500) AS server_errors, server_errors / nullif(requests, 0) AS error_rate,
        quantile_disc(latency_ms, 0.5) AS p50_ms, quantile_disc(latency_ms, 0.95) AS p95_ms,
        quantile_disc(latency_ms, 0.99) AS p99_ms
    FROM (SELECT DISTINCT * FROM service_logs WHERE http_status IS NOT NULL OR latency_ms IS NOT NULL) GROUP BY 1, 2
)
SELECT *, if(service = 'api' AND error_rate > 0.05, ['api_error_rate'], [])
        || if(service = 'api' AND p95_ms > 2000, ['api_latency'], [])
        || if(service = 'worker' AND p95_ms > 60000, ['worker_time'], []) AS alerts,
    CASE WHEN 'api_error_rate' IN alerts THEN 'critical' WHEN len(alerts) > 0 THEN 'warning' ELSE 'ok' END AS level
FROM hourly
