WITH documents AS (SELECT DISTINCT * FROM case_documents),
fields AS (SELECT DISTINCT * FROM extracted_fields)
SELECT document_type, count(DISTINCT document_id) AS total_documents, avg(confidence) AS avg_confidence,
    count(*) FILTER (is_corrected) AS corrections_count,
    100 * corrections_count / nullif(count(extraction_id), 0) AS correction_rate_pct
FROM documents LEFT JOIN fields USING (document_id) WHERE (uploaded_at AT TIME ZONE 'UTC')::DATE >= DATE '2025-12-23'
GROUP BY 1 ORDER BY total_documents DESC
