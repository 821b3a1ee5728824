WITH fields AS (SELECT DISTINCT * FROM extracted_fields)
SELECT case_id, field_name, value, confidence, document_id,
    count(*) OVER same_field AS candidates, count(DISTINCT value) OVER same_field AS distinct_values
FROM fields WHERE value IS NOT NULL
WINDOW same_field AS (PARTITION BY case_id, field_name)
QUALIFY row_number() OVER (same_field
    ORDER BY confidence DESC NULLS LAST, extracted_at DESC, extraction_id) = 1
