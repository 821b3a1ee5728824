SELECT (created_at AT TIME ZONE 'UTC')::DATE AS day, status, loan_type, count(*) AS case_count,
    avg(loan_amount::DOUBLE) AS avg_loan_amount
FROM (SELECT DISTINCT * FROM loan_cases) GROUP BY ALL
