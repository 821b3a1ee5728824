SELECT resource, service, date_trunc('hour', sampled_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour,
    count(DISTINCT instance) AS instances, sum(used) / sum(capacity) AS utilization, max(used / capacity) AS peak,
    utilization > if(resource = 'slots', 0.9, 0.8) AS warning
FROM (SELECT DISTINCT * FROM resource_samples WHERE used >= 0 AND capacity > 0) GROUP BY 1, 2, 3
