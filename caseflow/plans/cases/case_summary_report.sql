SELECT (created_at AT TIME ZONE 'UTC')::DATE AS day, loan_type, status, count(*) AS case_count,
    avg(loan_amount::DOUBLE) AS avg_loan_amount, min(loan_amount) AS min_loan_amount,
        max(loan_amount) AS max_loan_amount
FROM (SELECT DISTINCT * FROM loan_cases) WHERE day >= DATE '2025-11-30'
GROUP BY ALL ORDER BY day DESC, case_count DESC
