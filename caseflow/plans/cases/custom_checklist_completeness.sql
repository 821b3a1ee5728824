WITH cases AS (SELECT DISTINCT ON (case_id) * FROM loan_cases ORDER BY case_id, created_at DESC),
checked AS (
    SELECT loan_type, coalesce(types, []) AS received,
        ['drivers_license', 'paystub_recent_2'] || CASE loan_type
            WHEN 'auto' THEN ['bank_statement_30days', 'proof_of_insurance']
            WHEN 'personal' THEN ['bank_statement_60days']
            WHEN 'mortgage' THEN ['w2_2years', 'bank_statement_60days', 'tax_returns_2years']
            ELSE ['bank_statement_30days'] END AS standard,
        CASE loan_type WHEN 'mortgage' THEN ['proof_of_insurance'] WHEN 'personal' THEN ['utility_bill'] ELSE [] END
            AS added
    FROM cases LEFT JOIN (SELECT case_id, list(document_type) AS types FROM case_documents GROUP BY 1) USING (case_id)
)
SELECT loan_type, count(*) AS cases, count(*) FILTER (list_has_all(received, standard)) AS complete_standard,
    count(*) FILTER (list_has_all(received, standard || added)) AS complete_custom,
    complete_standard - complete_custom AS newly_incomplete
FROM checked GROUP BY 1
