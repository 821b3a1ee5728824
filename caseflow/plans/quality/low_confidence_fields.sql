WITH fields AS (SELECT DISTINCT * FROM extracted_fields)
SELECT case_id, document_id, list_sort(list(DISTINCT field_name) FILTER (confidence < 0.85)) AS low_fields,
    count(*) FILTER (confidence < 0.85) AS low_count, count(*) AS field_count, min(confidence) AS min_confidence
FROM fields GROUP BY 1, 2 HAVING low_count > 0
