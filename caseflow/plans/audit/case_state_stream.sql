WITH status_events AS (
    SELECT DISTINCT event_id, case_id, timestamp, actor, j ->> 'status' AS status
    FROM (SELECT *, try(if(json_type(payload) = 'OBJECT', payload, NULL)) AS j FROM audit_log)
    WHERE event_type IN ('CASE_CREATED', 'STATUS_CHANGED') AND case_id IS NOT NULL
        AND json_type(j, 'status') = 'VARCHAR'
),
moves AS (
    SELECT *, lag(status) OVER (PARTITION BY case_id ORDER BY timestamp, event_id) AS from_status FROM status_events
),
assessed AS (
    SELECT *, from_status <> status AND (from_status, status) NOT IN (
        ('SUBMITTED', 'EXTRACTING'), ('EXTRACTING', 'NEEDS_REVIEW'), ('EXTRACTING', 'READY_FOR_REVIEW'),
        ('NEEDS_REVIEW', 'READY_FOR_REVIEW'), ('NEEDS_REVIEW', 'READY_FOR_DECISION'),
        ('READY_FOR_REVIEW', 'NEEDS_REVIEW'), ('READY_FOR_REVIEW', 'READY_FOR_DECISION'),
        ('READY_FOR_DECISION', 'APPROVED'), ('READY_FOR_DECISION', 'REJECTED')
    ) AS illegal
    FROM moves
)
SELECT case_id, last(status ORDER BY timestamp, event_id) AS status, max(timestamp) AS updated_at,
    count(*) AS events, count(*) FILTER (illegal) AS illegal_moves
FROM assessed GROUP BY 1
