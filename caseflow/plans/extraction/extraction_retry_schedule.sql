WITH attempts AS (
    SELECT *, row_number() OVER calls::INT AS attempt FROM processor_replies
    WINDOW calls AS (
        PARTITION BY document_id ORDER BY replied_at, call_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY attempt <= 5 AND count(*) FILTER (outcome IN ('ok', 'permanent')) OVER calls = 0
)
SELECT document_id, attempt, call_id,
    CASE WHEN outcome = 'ok' THEN 'ack' WHEN outcome = 'permanent' THEN 'fail'
         WHEN attempt = 5 THEN 'dead_letter' ELSE 'retry' END AS action,
    CASE WHEN action = 'retry' THEN [10, 20, 40, 80][attempt] END AS wait_seconds,
    replied_at + to_seconds(wait_seconds) AS next_attempt_at,
    action = 'retry' AND attempt = (SELECT count(*) FROM processor_replies r WHERE r.document_id = a.document_id)
        AS pending
FROM attempts a
