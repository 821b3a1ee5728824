WITH cases AS (SELECT DISTINCT ON (case_id) * FROM loan_cases ORDER BY case_id, created_at DESC),
documents AS (SELECT DISTINCT * FROM case_documents),
fields AS (SELECT DISTINCT * FROM extracted_fields),
scored AS (
    SELECT d.case_id, document_id, document_type, status, uploaded_at, count(extraction_id) AS fields_extracted,
        coalesce(round(avg(confidence), 9), 0) AS avg_confidence
    FROM documents d LEFT JOIN fields USING (document_id) GROUP BY ALL
),
listed AS (
    SELECT case_id, list(document_type) AS received,
        list(struct_pack(document_id, document_type, status, uploaded_at, fields_extracted, avg_confidence,
            needs_review := avg_confidence <> 0 AND avg_confidence < 0.85) ORDER BY uploaded_at, document_id) AS entries
    FROM scored GROUP BY 1
),
best AS (
    SELECT case_id, field_name, value FROM fields WHERE value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY case_id, field_name
        ORDER BY confidence DESC NULLS LAST, extracted_at DESC, extraction_id) = 1
)
SELECT case_id, status, created_at, updated_at, loan_type, loan_amount, coalesce(entries, []) AS documents,
    list_filter(
        ['drivers_license', 'paystub_recent_2'] || CASE loan_type
            WHEN 'auto' THEN ['bank_statement_30days', 'proof_of_insurance']
            WHEN 'personal' THEN ['bank_statement_60days']
            WHEN 'mortgage' THEN ['w2_2years', 'bank_statement_60days', 'tax_returns_2years']
            ELSE ['bank_statement_30days'] END,
        lambda required: NOT list_contains(coalesce(received, []), required)) AS missing_documents,
    (SELECT value FROM best b WHERE b.case_id = c.case_id AND field_name = 'full_name') AS full_name,
    (SELECT value FROM best b WHERE b.case_id = c.case_id AND field_name = 'date_of_birth') AS date_of_birth,
    (SELECT value FROM best b WHERE b.case_id = c.case_id AND field_name = 'annual_income') AS annual_income
FROM cases c LEFT JOIN listed USING (case_id)
