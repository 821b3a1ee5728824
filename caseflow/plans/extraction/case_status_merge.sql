WITH writes AS (
    SELECT case_id, replied_at,
        coalesce(round(list_avg(list_transform(entities, lambda entity: entity.confidence)), 9), 0) AS score
    FROM processor_replies JOIN case_documents USING (document_id) WHERE outcome = 'ok'
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY replied_at DESC, call_id DESC) = 1
),
paired AS (
    SELECT DISTINCT case_id, created_at, status, updated_at, replied_at, score,
        coalesce(updated_at < replied_at, false) AS written
    FROM loan_cases LEFT JOIN writes USING (case_id)
)
SELECT case_id, created_at, p.status AS previous_status,
    CASE WHEN NOT written THEN p.status WHEN score < 0.85 THEN 'NEEDS_REVIEW' ELSE 'READY_FOR_REVIEW' END AS status,
    if(written, replied_at, p.updated_at) AS updated_at, written
FROM paired p
