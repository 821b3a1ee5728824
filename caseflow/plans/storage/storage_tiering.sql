SELECT DISTINCT document_id, gcs_uri, file_size_bytes, (DATE '2025-12-30' - day)::INT AS age_days,
    CASE WHEN age_days >= 2555 THEN 'DELETE' WHEN age_days >= 365 THEN 'COLDLINE'
         WHEN age_days >= 90 THEN 'NEARLINE' ELSE 'STANDARD' END AS storage_class,
    day + CASE storage_class WHEN 'STANDARD' THEN 90 WHEN 'NEARLINE' THEN 365 WHEN 'COLDLINE' THEN 2555 END
        AS next_change
FROM (SELECT *, (uploaded_at AT TIME ZONE 'UTC')::DATE AS day FROM case_documents)
