WITH status_events AS (
    SELECT DISTINCT event_id, case_id, timestamp, actor, j ->> 'status' AS status
    FROM (SELECT *, try(if(json_type(payload) = 'OBJECT', payload, NULL)) AS j FROM audit_log)
    WHERE event_type IN ('CASE_CREATED', 'STATUS_CHANGED') AND case_id IS NOT NULL
        AND json_type(j, 'status') = 'VARCHAR'
),
existing AS (
    SELECT * FROM loan_cases WHERE created_at <= TIMESTAMPTZ '2025-12-28 18:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY created_at DESC) = 1
),
last_events AS (
    SELECT * FROM status_events WHERE timestamp <= TIMESTAMPTZ '2025-12-28 18:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY timestamp DESC, event_id DESC) = 1
)
SELECT case_id, member_id, loan_type, loan_amount, coalesce(e.status, 'SUBMITTED') AS status,
    coalesce(timestamp, created_at) AS status_since, c.status AS current_status,
    coalesce(e.status, 'SUBMITTED') <> c.status AS differs
FROM existing c LEFT JOIN last_events e USING (case_id)
