WITH cases AS (SELECT DISTINCT ON (case_id) * FROM loan_cases ORDER BY case_id, created_at DESC),
intake AS (
    SELECT case_id, loan_type,
        ['drivers_license', 'paystub_recent_2'] || CASE loan_type
            WHEN 'auto' THEN ['bank_statement_30days', 'proof_of_insurance']
            WHEN 'personal' THEN ['bank_statement_60days']
            WHEN 'mortgage' THEN ['w2_2years', 'bank_statement_60days', 'tax_returns_2years']
            ELSE ['bank_statement_30days'] END AS required
    FROM cases
),
lists AS (
    SELECT 'intake' AS ruleset, * FROM intake
    UNION ALL
    SELECT 'chat', case_id, loan_type, list_filter(required, lambda type: type <> 'proof_of_insurance') FROM intake
),
required AS (
    SELECT ruleset, case_id, unnest(required) AS document_type, generate_subscripts(required, 1)::INT AS position,
        loan_type
    FROM lists
)
SELECT * FROM required ANTI JOIN case_documents USING (case_id, document_type)
