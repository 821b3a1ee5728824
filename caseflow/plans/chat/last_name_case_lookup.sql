WITH cases AS (SELECT DISTINCT ON (case_id) * FROM loan_cases ORDER BY case_id, created_at DESC),
requests AS (
    SELECT DISTINCT request_id, nullif(trim(lower(nfc_normalize(params.last_name)), ' '), '') AS name FROM chat_requests
    WHERE tag = 'get_case_status' AND coalesce(params.case_id, '') = '' AND params.last_name IS NOT NULL
),
candidates AS (
    SELECT trim(lower(nfc_normalize(last_name)), ' ') AS name, cases.* FROM member_profiles JOIN cases USING (member_id)
)
SELECT request_id, count(DISTINCT member_id) AS members,
    CASE members WHEN 0 THEN 'not_found' WHEN 1 THEN 'found' ELSE 'ambiguous' END AS outcome,
    CASE WHEN members = 1 THEN last(c.case_id ORDER BY created_at, c.case_id) END AS case_id,
    CASE WHEN members = 1 THEN last(c.status ORDER BY created_at, c.case_id) END AS status
FROM requests LEFT JOIN candidates c USING (name) GROUP BY 1
