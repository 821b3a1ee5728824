SELECT row_number() OVER (ORDER BY created_at DESC, case_id)::INT AS position, *
FROM (SELECT DISTINCT case_id, status, created_at FROM loan_cases)
QUALIFY position <= 5
