WITH children AS (
    SELECT 'case_documents' AS child_table, case_id FROM (SELECT DISTINCT * FROM case_documents)
    UNION ALL BY NAME
    SELECT 'extracted_fields' AS child_table, case_id, document_id FROM (SELECT DISTINCT * FROM extracted_fields)
    UNION ALL BY NAME
    SELECT 'field_corrections' AS child_table, case_id, document_id, nullif(extraction_id, 'unknown') AS extraction_id
    FROM (SELECT DISTINCT * FROM field_corrections)
    UNION ALL BY NAME
    SELECT 'audit_log' AS child_table, case_id,
        try(if(event_type = 'DOCUMENT_UPLOADED' AND json_type(payload, '$.document_id') = 'VARCHAR',
            payload ->> '$.document_id', NULL)) AS document_id
    FROM (SELECT DISTINCT * FROM audit_log)
),
pointers AS (UNPIVOT children ON case_id, document_id, extraction_id INTO NAME reference VALUE id),
parents AS (
    SELECT 'case_id' AS reference, case_id AS id FROM loan_cases
    UNION ALL SELECT 'document_id', document_id FROM case_documents
    UNION ALL SELECT 'extraction_id', extraction_id FROM extracted_fields
)
SELECT child_table, reference, id AS missing_id, count(*) AS child_rows
FROM pointers ANTI JOIN parents USING (reference, id) GROUP BY ALL
