WITH limits(table_name, days) AS (
    VALUES ('loan_cases', 2555), ('case_documents', 2555), ('extracted_fields', 2555), ('field_corrections', NULL),
        ('audit_log', 3650)
),
stored AS (
    SELECT 'loan_cases' AS table_name, created_at AS moment FROM loan_cases
    UNION ALL SELECT 'case_documents', uploaded_at FROM case_documents
    UNION ALL SELECT 'extracted_fields', extracted_at FROM extracted_fields
    UNION ALL SELECT 'field_corrections', review_timestamp FROM field_corrections
    UNION ALL SELECT 'audit_log', timestamp FROM audit_log
),
aged AS (
    SELECT *, (moment AT TIME ZONE 'UTC')::DATE AS day, (DATE '2025-12-30' - day > days) IS TRUE AS expired
    FROM limits LEFT JOIN stored USING (table_name)
)
SELECT table_name, count(moment) FILTER (NOT expired) AS rows_kept, count(*) FILTER (expired) AS rows_dropped,
    count(DISTINCT day) FILTER (expired) AS days_dropped, min(moment) FILTER (NOT expired) AS oldest_kept
FROM aged GROUP BY 1
