SELECT 'loan_cases' AS table_name, count(*) AS row_count, max(created_at) AS newest_at FROM loan_cases
UNION ALL SELECT 'case_documents', count(*), max(uploaded_at) FROM case_documents
UNION ALL SELECT 'extracted_fields', count(*), max(extracted_at) FROM extracted_fields
UNION ALL SELECT 'field_corrections', count(*), max(review_timestamp) FROM field_corrections
UNION ALL SELECT 'audit_log', count(*), max(timestamp) FROM audit_log
