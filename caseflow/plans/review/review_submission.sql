WITH reviews AS (
    SELECT DISTINCT request_id, case_id, try(if(json_type(body) = 'OBJECT', body, NULL)) AS j FROM api_requests
    WHERE route = 'review'
),
listed AS (
    SELECT *, coalesce(json_type(j, 'field_corrections'), 'NULL') AS kind,
        if(kind = 'ARRAY', json_extract(j, '$.field_corrections[*]'), []) AS entries
    FROM reviews
),
assessed AS (
    SELECT *, case_id IS NOT NULL AND j IS NOT NULL AND kind IN ('NULL', 'ARRAY')
        AND len(list_filter(entries, lambda e: (e ->> 'field_name') IS NULL OR NOT json_exists(e,
            'corrected_value'))) = 0
        AND (len(entries) = 0 OR (j ->> 'document_id') IS NOT NULL) AS accepted
    FROM listed
),
entries AS (
    SELECT request_id, j, unnest(entries) AS e, (generate_subscripts(entries, 1) - 1)::INT AS place
    FROM assessed WHERE accepted
),
corrections AS (
    SELECT request_id, place, j ->> 'document_id' AS document_id,
        coalesce(e ->> 'extraction_id', 'unknown') AS extraction_id, e ->> 'field_name' AS field_name,
        e ->> 'extracted_value' AS original_value, e ->> 'corrected_value' AS corrected_value,
        coalesce(e ->> 'reason', 'Human review') AS correction_reason
    FROM entries
)
SELECT request_id, coalesce(place, -1) AS position, case_id, accepted,
    CASE WHEN accepted THEN coalesce(j ->> 'reviewer_id', 'anonymous') END AS reviewer_id,
    CASE WHEN accepted THEN len(entries)::INT END AS corrections_applied,
    CASE WHEN accepted AND case_id IN (SELECT case_id FROM loan_cases) THEN 'READY_FOR_DECISION' END AS case_status,
    corrections.* EXCLUDE (request_id, place)
FROM assessed LEFT JOIN corrections USING (request_id)
