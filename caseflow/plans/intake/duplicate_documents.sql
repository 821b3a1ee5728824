SELECT document_id, case_id, file_hash_sha256,
    first(document_id) OVER (PARTITION BY case_id, file_hash_sha256 ORDER BY uploaded_at, document_id) AS survivor_id,
    count(*) OVER (PARTITION BY case_id, file_hash_sha256) AS group_size
FROM (SELECT DISTINCT * FROM case_documents WHERE file_hash_sha256 IS NOT NULL)
QUALIFY survivor_id <> document_id
