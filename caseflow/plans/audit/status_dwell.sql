WITH status_events AS (
    SELECT DISTINCT event_id, case_id, timestamp, actor, j ->> 'status' AS status
    FROM (SELECT *, try(if(json_type(payload) = 'OBJECT', payload, NULL)) AS j FROM audit_log)
    WHERE event_type IN ('CASE_CREATED', 'STATUS_CHANGED') AND case_id IS NOT NULL
        AND json_type(j, 'status') = 'VARCHAR'
),
moves AS (
    SELECT *, lag(status) OVER (PARTITION BY case_id ORDER BY timestamp, event_id) AS from_status FROM status_events
),
stays AS (
    SELECT status,
        (epoch_us(lead(timestamp) OVER (PARTITION BY case_id ORDER BY timestamp, event_id)) - epoch_us(timestamp))
            / 1e6 AS duration
    FROM moves WHERE from_status IS DISTINCT FROM status
)
SELECT status, count(duration) AS closed_stays, count(*) - count(duration) AS open_stays, avg(duration) AS mean_seconds,
    quantile_disc(duration, 0.5) AS p50_seconds, quantile_disc(duration, 0.95) AS p95_seconds
FROM stays GROUP BY 1
