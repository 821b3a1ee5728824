WITH fields AS (SELECT DISTINCT * FROM extracted_fields),
scored AS (
    SELECT case_id, document_id, coalesce(round(avg(confidence), 9), 0) < 0.85 AS weak, max(extracted_at) AS read_at
    FROM fields GROUP BY ALL
)
SELECT case_id, count(*) AS documents, count(*) FILTER (weak) AS weak_documents,
    last(document_id ORDER BY read_at, document_id) AS last_document_id,
    if(last(weak ORDER BY read_at, document_id), 'NEEDS_REVIEW', 'READY_FOR_REVIEW') AS status_last_document,
    if(bool_or(weak), 'NEEDS_REVIEW', 'READY_FOR_REVIEW') AS status_all_documents,
    status_last_document <> status_all_documents AS hidden
FROM scored GROUP BY 1
