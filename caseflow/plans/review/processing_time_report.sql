WITH starts AS (
    SELECT case_id, min(timestamp) AS started_at FROM audit_log
    WHERE event_type = 'CASE_CREATED' AND case_id IS NOT NULL GROUP BY 1
),
measures AS (
    SELECT *, unnest(['first_response', 'review']) AS measure,
        unnest(['EXTRACTION_COMPLETED', 'REVIEW_COMPLETED']) AS ending, unnest([600, 172800]) AS target
    FROM starts
),
durations AS (
    SELECT *, ((SELECT epoch_us(min(timestamp)) FROM audit_log a
        WHERE a.case_id = m.case_id AND event_type = ending AND timestamp >= started_at) - epoch_us(started_at)
    ) / 1e6 AS duration
    FROM measures m
)
SELECT date_trunc('month', started_at AT TIME ZONE 'UTC')::DATE AS month, measure, count(*) AS cases,
    count(duration) AS reached, count(*) FILTER (duration < target) AS within_target,
    avg(duration) AS mean_seconds, quantile_disc(duration, 0.95) AS p95_seconds
FROM durations GROUP BY 1, 2
