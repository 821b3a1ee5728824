WITH names(table_name) AS (
    VALUES ('loan_cases'), ('case_documents'), ('extracted_fields'), ('field_corrections'), ('audit_log')
),
stored AS (
    SELECT 'loan_cases' AS table_name, case_id AS id, created_at AS moment, to_json(t) AS content FROM loan_cases t
    UNION ALL SELECT 'case_documents', document_id, uploaded_at, to_json(t) FROM case_documents t
    UNION ALL SELECT 'extracted_fields', extraction_id, extracted_at, to_json(t) FROM extracted_fields t
    UNION ALL SELECT 'field_corrections', correction_id, review_timestamp, to_json(t) FROM field_corrections t
    UNION ALL SELECT 'audit_log', event_id, timestamp, to_json(t) FROM audit_log t
),
compared AS (SELECT *, count(DISTINCT content) OVER (PARTITION BY table_name, id) AS variants FROM stored)
SELECT table_name, count(id) AS row_count, count(id) - count(DISTINCT content) AS repeated_rows,
    count(DISTINCT id) FILTER (variants > 1) AS colliding_ids, min(moment) AS oldest_at, max(moment) AS newest_at
FROM names LEFT JOIN compared USING (table_name) GROUP BY 1
