WITH cases AS (SELECT DISTINCT ON (case_id) * FROM loan_cases ORDER BY case_id, created_at DESC),
checked AS (
    SELECT status, coalesce(types, []) AS seen, 'CASE_CREATED' NOT IN seen AS lacks_created,
        status <> 'SUBMITTED' AND 'DOCUMENT_UPLOADED' NOT IN seen AS lacks_upload,
        status IN ('READY_FOR_DECISION', 'APPROVED', 'REJECTED') AND 'REVIEW_COMPLETED' NOT IN seen AS lacks_review
    FROM cases LEFT JOIN (SELECT case_id, list(DISTINCT event_type) AS types FROM audit_log GROUP BY 1) USING (case_id)
)
SELECT status, count(*) AS cases, count(*) FILTER (lacks_created) AS no_created,
    count(*) FILTER (lacks_upload) AS no_upload, count(*) FILTER (lacks_review) AS no_review,
    count(*) FILTER (NOT (lacks_created OR lacks_upload OR lacks_review)) AS complete_cases,
    complete_cases / count(*) AS complete_share
FROM checked GROUP BY 1
