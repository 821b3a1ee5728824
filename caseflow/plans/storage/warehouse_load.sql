WITH stored AS (
    SELECT 'loan_cases' AS table_name, case_id, created_at AS moment FROM (SELECT DISTINCT * FROM loan_cases)
    UNION ALL SELECT 'case_documents', case_id, uploaded_at FROM (SELECT DISTINCT * FROM case_documents)
    UNION ALL SELECT 'extracted_fields', case_id, extracted_at FROM (SELECT DISTINCT * FROM extracted_fields)
    UNION ALL SELECT 'field_corrections', case_id, review_timestamp FROM (SELECT DISTINCT * FROM field_corrections)
    UNION ALL SELECT 'audit_log', case_id, timestamp FROM (SELECT DISTINCT * FROM audit_log)
)
SELECT table_name, (moment AT TIME ZONE 'UTC')::DATE AS day, count(*) AS row_count,
    count(DISTINCT case_id) AS case_count, min(moment) AS first_at, max(moment) AS last_at
FROM stored GROUP BY 1, 2
