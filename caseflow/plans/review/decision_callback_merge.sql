WITH cases AS (SELECT DISTINCT ON (case_id) * FROM loan_cases ORDER BY case_id, created_at DESC),
callbacks AS (
    SELECT DISTINCT request_id, received_at, case_id,
        try(if(json_type(body) = 'OBJECT', body, NULL)) ->> 'status' AS decision
    FROM api_requests WHERE route = 'decision'
)
SELECT case_id, decision AS status, request_id, received_at AS updated_at, count(*) OVER same_case AS decisions,
    count(DISTINCT decision) OVER same_case = 2 AS conflicting,
    cases.status AS previous_status, member_contact_email AS notify_email
FROM callbacks JOIN cases USING (case_id) WHERE decision IN ('APPROVED', 'REJECTED')
WINDOW same_case AS (PARTITION BY case_id)
QUALIFY row_number() OVER (same_case ORDER BY received_at DESC, request_id DESC) = 1
