WITH cases AS (SELECT DISTINCT ON (case_id) * FROM loan_cases ORDER BY case_id, created_at DESC),
everything AS (
    SELECT case_id, status, loan_type, loan_amount, ssn, date_of_birth,
        (SELECT count(DISTINCT event_id) FROM audit_log a WHERE a.case_id = c.case_id) AS audit_events
    FROM cases c LEFT JOIN member_profiles USING (member_id)
)
SELECT 'auditor' AS role, * FROM everything
UNION ALL BY NAME SELECT 'loan_officer' AS role, * EXCLUDE (audit_events) FROM everything
UNION ALL BY NAME SELECT 'chatbot' AS role, case_id, status, loan_type FROM everything
