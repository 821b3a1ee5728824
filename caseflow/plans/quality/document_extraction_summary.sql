WITH documents AS (SELECT DISTINCT * FROM case_documents),
fields AS (SELECT DISTINCT * FROM extracted_fields),
scored AS (
    SELECT document_id, d.case_id, document_type, status, uploaded_at, count(extraction_id) AS fields_extracted,
        coalesce(round(avg(confidence), 9), 0) AS avg_confidence
    FROM documents d LEFT JOIN fields USING (document_id) GROUP BY ALL
)
SELECT *, avg_confidence <> 0 AND avg_confidence < 0.85 AS needs_review FROM scored
