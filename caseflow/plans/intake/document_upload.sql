WITH uploads AS (
    SELECT *, sha256(content) AS hash,
        first(request_id) OVER (PARTITION BY case_id, sha256(content) ORDER BY received_at, request_id) AS first_request
    FROM (SELECT DISTINCT * FROM api_requests WHERE route = 'upload')
),
matched AS (
    SELECT *,
        (SELECT first(document_id ORDER BY uploaded_at, document_id) FROM case_documents d
         WHERE d.case_id = u.case_id AND d.file_hash_sha256 = u.hash) AS stored_id
    FROM uploads u
),
assessed AS (
    SELECT *,
        CASE WHEN NOT EXISTS (FROM loan_cases c WHERE c.case_id = u.case_id) THEN 'case_not_found'
             WHEN content IS NULL THEN 'no_file'
             WHEN stored_id IS NOT NULL OR first_request <> request_id THEN 'duplicate'
             ELSE 'success' END AS upload_status
    FROM matched u
),
files AS (
    SELECT request_id, hash AS file_hash_sha256, octet_length(content) AS file_size_bytes,
        stored_id AS existing_document_id,
        coalesce(stored_id, 'doc-' || sha256('["doc","' || first_request || '"]')[:32]) AS document_id
    FROM assessed WHERE upload_status IN ('duplicate', 'success')
),
new_files AS (
    SELECT request_id, coalesce(document_type, 'unknown') AS document_type,
        coalesce(nullif(content_type, ''), 'application/pdf') AS mime_type,
        CASE WHEN contains(file_name, '.') THEN string_split(file_name, '.')[-1] ELSE 'pdf' END AS extension
    FROM assessed WHERE upload_status = 'success'
)
SELECT * FROM (SELECT request_id, case_id, upload_status FROM assessed)
LEFT JOIN files USING (request_id) LEFT JOIN new_files USING (request_id)
