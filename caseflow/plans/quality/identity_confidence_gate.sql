WITH documents AS (SELECT DISTINCT * FROM case_documents),
fields AS (SELECT DISTINCT * FROM extracted_fields)
SELECT document_id, d.case_id, count(*) AS identity_fields,
    list_sort(list(DISTINCT field_name) FILTER (coalesce(confidence, 0) <= 0.95)) AS failing_fields,
    min(confidence) AS min_confidence
FROM documents d JOIN fields USING (document_id)
WHERE document_type IN ('drivers_license', 'passport')
    AND field_name IN ('full_name', 'date_of_birth', 'address', 'license_number', 'passport_number')
GROUP BY 1, 2 HAVING len(failing_fields) > 0
