WITH cases AS (SELECT DISTINCT ON (case_id) * FROM loan_cases ORDER BY case_id, created_at DESC),
fields AS (SELECT DISTINCT * FROM extracted_fields),
queue AS (
    SELECT case_id, created_at + INTERVAL 24 HOUR AS due_at, min(confidence) AS min_confidence,
        count(*) FILTER (confidence < 0.85) AS low_fields
    FROM cases LEFT JOIN fields USING (case_id) WHERE status = 'NEEDS_REVIEW' GROUP BY 1, 2
)
SELECT case_id, row_number() OVER (ORDER BY urgent DESC, min_confidence NULLS FIRST, due_at, case_id) AS position,
    due_at, urgent, min_confidence, low_fields
FROM (SELECT *, due_at < TIMESTAMPTZ '2025-12-30 18:00:00+00' + INTERVAL 2 HOUR AS urgent FROM queue)
