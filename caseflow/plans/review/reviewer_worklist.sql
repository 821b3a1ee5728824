WITH cases AS (SELECT DISTINCT ON (case_id) * FROM loan_cases ORDER BY case_id, created_at DESC),
fields AS (SELECT DISTINCT * FROM extracted_fields),
waiting AS (
    SELECT case_id, created_at + INTERVAL 24 HOUR AS due_at, min(confidence) AS min_confidence
    FROM cases LEFT JOIN fields USING (case_id) WHERE status = 'NEEDS_REVIEW' GROUP BY 1, 2
),
queue AS (
    SELECT *, row_number() OVER (ORDER BY urgent DESC, min_confidence NULLS FIRST, due_at, case_id) AS position
    FROM (SELECT *, due_at < TIMESTAMPTZ '2025-12-30 18:00:00+00' + INTERVAL 2 HOUR AS urgent FROM waiting)
),
tasks AS (
    SELECT case_id, document_id, min(confidence) AS least,
        list(struct_pack(extraction_id, field_name, value, confidence, page_number, bounding_box)
            ORDER BY confidence, extraction_id) AS fields
    FROM fields
    ANTI JOIN (FROM field_corrections WHERE extraction_id <> 'unknown') by_id USING (extraction_id)
    ANTI JOIN (FROM field_corrections WHERE extraction_id = 'unknown') by_name USING (case_id, document_id, field_name)
    WHERE confidence < 0.85 AND is_corrected IS NOT TRUE GROUP BY 1, 2
)
SELECT row_number() OVER (ORDER BY position, least, document_id) AS item, position, case_id, due_at, urgent,
    document_id, document_type, gcs_uri, coalesce(tasks.fields, []) AS fields
FROM queue LEFT JOIN tasks USING (case_id)
    LEFT JOIN (SELECT DISTINCT document_id, document_type, gcs_uri FROM case_documents) USING (document_id)
