SELECT remote_ip, time_bucket(INTERVAL 1 MINUTE, logged_at) AS minute, count(*) AS requests,
    count(*) - 100 AS excess, count(*) FILTER (http_status >= 400) AS refused_or_failed
FROM (SELECT DISTINCT * FROM service_logs WHERE service = 'api' AND remote_ip IS NOT NULL)
GROUP BY 1, 2 HAVING requests > 100
