WITH cases AS (SELECT DISTINCT ON (case_id) * FROM loan_cases ORDER BY case_id, created_at DESC),
best AS (
    SELECT document_id, field_name, value FROM extracted_fields WHERE value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY document_id, field_name
        ORDER BY confidence DESC NULLS LAST, extracted_at DESC, extraction_id) = 1
),
compared AS (
    SELECT DISTINCT d.document_id, c.member_id,
        trim(regexp_replace(lower(names.value), '[[:space:]]+', ' ', 'g'), ' ')
            = trim(regexp_replace(lower(first_name || ' ' || last_name), '[[:space:]]+', ' ', 'g'), ' ') AS same_name,
        regexp_replace(births.value, '^[[:space:]]+|[[:space:]]+$', '', 'g')
            IN (strftime(date_of_birth, '%Y-%m-%d'), strftime(date_of_birth, '%m/%d/%Y')) AS same_birth
    FROM case_documents d
    LEFT JOIN cases c USING (case_id)
    LEFT JOIN member_profiles USING (member_id)
    LEFT JOIN best names ON names.document_id = d.document_id AND names.field_name = 'full_name'
    LEFT JOIN best births ON births.document_id = d.document_id AND births.field_name = 'date_of_birth'
    WHERE document_type IN ('drivers_license', 'passport')
)
SELECT document_id, member_id,
    CASE same_name WHEN true THEN 'match' WHEN false THEN 'mismatch' ELSE 'unknown' END AS name_check,
    CASE same_birth WHEN true THEN 'match' WHEN false THEN 'mismatch' ELSE 'unknown' END AS birth_check,
    coalesce(same_name AND same_birth, false) AS verified
FROM compared
