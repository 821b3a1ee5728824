WITH cases AS (SELECT DISTINCT ON (case_id) * FROM loan_cases ORDER BY case_id, created_at DESC),
required AS (
    SELECT case_id, date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE AS month, unnest(
        ['drivers_license', 'paystub_recent_2'] || CASE loan_type
            WHEN 'auto' THEN ['bank_statement_30days', 'proof_of_insurance']
            WHEN 'personal' THEN ['bank_statement_60days']
            WHEN 'mortgage' THEN ['w2_2years', 'bank_statement_60days', 'tax_returns_2years']
            ELSE ['bank_statement_30days'] END) AS document_type
    FROM cases
),
counts AS (
    SELECT month, document_type, count(*) AS required_cases, count(*) - count(arrived) AS missing_cases
    FROM required
    LEFT JOIN (SELECT DISTINCT case_id, document_type, true AS arrived
        FROM case_documents) USING (case_id, document_type)
    GROUP BY ALL
)
SELECT month, row_number() OVER (PARTITION BY month ORDER BY missing_cases DESC, document_type)::INT AS place,
    document_type, required_cases, missing_cases, missing_cases / required_cases AS missing_share
FROM counts WHERE missing_cases > 0 QUALIFY place <= 3
