WITH cases AS (SELECT DISTINCT ON (case_id) * FROM loan_cases ORDER BY case_id, created_at DESC),
turns AS (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY received_at, request_id) AS turn
    FROM (SELECT DISTINCT * FROM chat_requests)
)
SELECT request_id, session_id, params.case_id AS case_id, coalesce(params.phone, 'the number on file') AS phone,
    received_at + INTERVAL 2 HOUR AS call_by, status AS case_status, member_contact_phone AS phone_on_file,
    if(session_id IS NULL, 0, turn - 1) AS earlier_requests
FROM turns LEFT JOIN cases ON cases.case_id = params.case_id WHERE tag = 'escalate_to_human'
