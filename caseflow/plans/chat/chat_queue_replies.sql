WITH status_events AS (
    SELECT DISTINCT event_id, case_id, timestamp, j ->> 'status' AS status,
        status IN ('SUBMITTED', 'EXTRACTING', 'NEEDS_REVIEW', 'READY_FOR_REVIEW') AS waits
    FROM (SELECT *, try(if(json_type(payload) = 'OBJECT', payload, NULL)) AS j FROM audit_log)
    WHERE event_type IN ('CASE_CREATED', 'STATUS_CHANGED') AND case_id IS NOT NULL
        AND json_type(j, 'status') = 'VARCHAR'
),
stays AS (
    SELECT *, lead(timestamp) OVER history AS until, lag(waits) OVER history AND NOT waits AS departs,
        min(timestamp) OVER history AS opened_at
    FROM status_events WINDOW history AS (PARTITION BY case_id ORDER BY timestamp, event_id)
),
questions AS (
    SELECT DISTINCT request_id, received_at, tag, params.case_id AS case_id, params.phone AS phone
    FROM chat_requests WHERE tag IN ('get_timeline', 'escalate_to_human')
),
assessed AS (
    SELECT q.*, status AS case_status,
        (SELECT count(*) FROM stays o WHERE o.waits AND o.timestamp <= received_at
            AND (o.until IS NULL OR o.until > received_at)) AS queue_depth,
        (SELECT count(*) FROM stays o WHERE o.departs AND o.timestamp <= received_at
            AND o.timestamp > received_at - INTERVAL 168 HOUR) AS departures,
        CASE WHEN waits AND tag = 'get_timeline' THEN opened_at + INTERVAL 24 HOUR END AS due_at
    FROM questions q
    LEFT JOIN stays s ON s.case_id = q.case_id AND timestamp <= received_at AND (until IS NULL OR until > received_at)
)
SELECT request_id, tag, case_id, case_status, queue_depth, due_at,
    CASE WHEN due_at IS NOT NULL THEN received_at + to_seconds(ceil(queue_depth * (604800 / (departures + 168))))
    END AS estimated_at,
    CASE
        WHEN tag = 'escalate_to_human' THEN concat('A loan officer will call you',
            ' about application ' || nullif(case_id, ''), ' at ', coalesce(phone, 'the number on file'),
            ' within two hours during business hours.')
        WHEN due_at IS NOT NULL THEN concat('We expect to have reviewed application ', case_id, ' by ',
            (estimated_at AT TIME ZONE 'UTC')::DATE, '.')
        WHEN case_status IS NOT NULL THEN concat('Application ', case_id, ' is not waiting for review.')
        ELSE concat('We have no news of application ' || nullif(case_id, '') || ' yet. ',
            'We aim to review every application within 24 hours and will e-mail you as soon as there is news.')
    END AS message
FROM assessed
