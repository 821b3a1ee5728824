WITH fields AS (SELECT DISTINCT * FROM extracted_fields),
applying AS (
    SELECT f.extraction_id, correction_id, corrected_value, reviewer_id, review_timestamp
    FROM fields f JOIN field_corrections c USING (extraction_id) WHERE c.extraction_id <> 'unknown'
    UNION ALL
    SELECT f.extraction_id, correction_id, corrected_value, reviewer_id, review_timestamp
    FROM fields f JOIN field_corrections c USING (case_id, document_id, field_name) WHERE c.extraction_id = 'unknown'
),
winners AS (
    SELECT * FROM applying
    QUALIFY row_number() OVER (PARTITION BY extraction_id ORDER BY review_timestamp DESC, correction_id DESC) = 1
)
SELECT extraction_id, case_id, document_id, field_name, if(correction_id IS NULL, f.value, corrected_value) AS value,
    f.value AS original_value, correction_id IS NOT NULL OR f.is_corrected IS TRUE AS is_corrected,
    reviewer_id, review_timestamp AS corrected_at
FROM fields f LEFT JOIN winners USING (extraction_id)
