SELECT DISTINCT case_id, created_at, member_id, loan_type, loan_amount, status
FROM loan_cases WHERE (created_at AT TIME ZONE 'UTC')::DATE = DATE '2025-12-29'
