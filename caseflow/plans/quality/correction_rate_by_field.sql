WITH documents AS (SELECT DISTINCT * FROM case_documents),
fields AS (SELECT DISTINCT * FROM extracted_fields),
checked AS (
    SELECT *, EXISTS (FROM field_corrections c WHERE c.extraction_id = f.extraction_id)
        OR EXISTS (FROM field_corrections c WHERE c.extraction_id = 'unknown' AND c.case_id = f.case_id
            AND c.document_id = f.document_id AND c.field_name = f.field_name) AS corrected
    FROM fields f
)
SELECT document_type, field_name, count(*) AS fields, count(*) FILTER (corrected) AS corrected_fields,
    avg(corrected::INT) AS correction_rate, avg(confidence) FILTER (corrected) AS confidence_corrected,
    avg(confidence) FILTER (NOT corrected) AS confidence_untouched
FROM checked JOIN documents USING (document_id) GROUP BY 1, 2
