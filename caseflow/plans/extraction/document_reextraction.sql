WITH documents AS (SELECT DISTINCT * FROM case_documents),
fields AS (SELECT DISTINCT * FROM extracted_fields),
asked AS (
    SELECT params.document_id AS document_id, max(received_at) AS requested_at
    FROM chat_requests WHERE tag = 'retry_extraction' GROUP BY 1
),
earlier AS (SELECT document_id, count(*) AS n, coalesce(round(avg(confidence), 9), 0) AS score FROM fields GROUP BY 1),
fresh AS (
    SELECT document_id, call_id, coalesce(len(entities), 0) AS n,
        coalesce(round(list_avg(list_transform(entities, lambda entity: entity.confidence)), 9), 0) AS score
    FROM processor_replies JOIN asked USING (document_id) WHERE outcome = 'ok' AND replied_at >= requested_at
    QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY replied_at, call_id) = 1
)
SELECT document_id, requested_at, call_id, coalesce(earlier.n, 0) AS old_fields, fresh.n AS new_fields,
    coalesce(earlier.score, 0) AS old_confidence, fresh.score AS new_confidence,
    CASE WHEN call_id IS NULL THEN status WHEN fresh.score < 0.85 THEN 'NEEDS_REVIEW' ELSE 'EXTRACTED' END AS status
FROM documents JOIN asked USING (document_id) LEFT JOIN earlier USING (document_id) LEFT JOIN fresh USING (document_id)
