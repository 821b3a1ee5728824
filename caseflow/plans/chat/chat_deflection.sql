WITH sessions AS (
    SELECT min(received_at) AS started_at, count(DISTINCT request_id) AS n,
        bool_or(tag = 'escalate_to_human') AS handed_over
    FROM chat_requests WHERE session_id IS NOT NULL GROUP BY session_id HAVING bool_or(tag = 'get_case_status')
)
SELECT (started_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS sessions, count(*) FILTER (handed_over) AS escalated,
    sum(n)::BIGINT AS requests, 1 - escalated / count(*) AS deflection_rate, deflection_rate > 0.5 AS meets_target
FROM sessions GROUP BY 1
