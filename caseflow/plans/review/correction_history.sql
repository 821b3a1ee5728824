SELECT case_id, document_id, field_name, row_number() OVER revisions AS revision, correction_id,
    lag(corrected_value, 1, original_value) OVER revisions AS previous_value,
    corrected_value, reviewer_id, review_timestamp, correction_reason,
    lead(correction_id) OVER revisions IS NULL AS is_latest
FROM (SELECT DISTINCT * FROM field_corrections)
WINDOW revisions AS (PARTITION BY case_id, document_id, field_name ORDER BY review_timestamp, correction_id)
