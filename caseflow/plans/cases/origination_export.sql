WITH cases AS (SELECT DISTINCT ON (case_id) * FROM loan_cases ORDER BY case_id, created_at DESC),
corrected AS (
    SELECT case_id, field_name, corrected_value AS value, true AS corrected FROM field_corrections
    QUALIFY row_number() OVER (PARTITION BY case_id, field_name ORDER BY review_timestamp DESC, correction_id DESC) = 1
),
untouched AS (
    SELECT case_id, field_name, value, false AS corrected
    FROM extracted_fields ANTI JOIN field_corrections USING (case_id, field_name) WHERE value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY case_id, field_name
        ORDER BY confidence DESC NULLS LAST, extracted_at DESC, extraction_id) = 1
),
listed AS (
    SELECT case_id, list(struct_pack(name := field_name, value, corrected) ORDER BY field_name) AS entries
    FROM (FROM corrected UNION ALL FROM untouched) GROUP BY 1
)
SELECT case_id, member_id, loan_type, loan_amount, status, coalesce(entries, []) AS fields
FROM cases LEFT JOIN listed USING (case_id)
