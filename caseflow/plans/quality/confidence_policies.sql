WITH documents AS (SELECT DISTINCT * FROM case_documents),
fields AS (SELECT DISTINCT * FROM extracted_fields),
measured AS (
    SELECT document_id, coalesce(round(avg(confidence), 9), 0) AS avg_confidence, min(confidence) AS min_confidence,
        min(confidence) FILTER (field_name IN ('full_name', 'date_of_birth', 'ssn', 'employer_ein')) AS min_critical
    FROM documents LEFT JOIN fields USING (document_id)
    WHERE extraction_id IS NOT NULL OR status IN ('EXTRACTED', 'NEEDS_REVIEW') GROUP BY 1
)
SELECT *, if(avg_confidence < 0.85, 'NEEDS_REVIEW', 'READY_FOR_REVIEW') AS by_average,
    if(avg_confidence < 0.85 OR min_critical < 0.80, 'NEEDS_REVIEW', 'READY_FOR_DECISION') AS by_critical,
    if(min_confidence IS NULL OR min_confidence < 0.85, 'NEEDS_HUMAN_REVIEW', 'READY_FOR_REVIEW') AS by_any_field
FROM measured
