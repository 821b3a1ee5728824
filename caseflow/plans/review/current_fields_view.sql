WITH reviews AS (
    SELECT *, coalesce(json_type(j, 'field_corrections'), 'NULL') AS kind,
        if(kind = 'ARRAY', json_extract(j, '$.field_corrections[*]'), []) AS entries
    FROM (
        SELECT DISTINCT request_id, received_at, case_id, try(if(json_type(body) = 'OBJECT', body, NULL)) AS j
        FROM api_requests WHERE route = 'review' AND case_id IS NOT NULL
    )
),
entries AS (
    SELECT *, unnest(entries) AS e, generate_subscripts(entries, 1) AS place FROM reviews
    WHERE (j ->> 'document_id') IS NOT NULL AND len(list_filter(entries,
        lambda entry: (entry ->> 'field_name') IS NULL OR NOT json_exists(entry, 'corrected_value'))) = 0
),
corrections AS (
    SELECT * FROM field_corrections
    UNION ALL BY NAME
    SELECT request_id, place, received_at AS review_timestamp, case_id, j ->> 'document_id' AS document_id,
        coalesce(e ->> 'extraction_id', 'unknown') AS extraction_id, e ->> 'field_name' AS field_name,
        e ->> 'corrected_value' AS corrected_value, coalesce(j ->> 'reviewer_id', 'anonymous') AS reviewer_id,
        'rev-' || left(sha256('["rev","' || request_id || '"]'), 32) AS review_id
    FROM entries
),
asked AS (
    SELECT params.document_id AS document_id, max(received_at) AS requested_at
    FROM chat_requests WHERE tag = 'retry_extraction' GROUP BY 1
),
readings AS (
    SELECT DISTINCT ON (document_id) document_id, case_id, entities
    FROM processor_replies JOIN asked USING (document_id) JOIN case_documents USING (document_id)
    WHERE outcome = 'ok' AND replied_at >= requested_at ORDER BY document_id, replied_at, call_id
),
fields AS (
    SELECT DISTINCT document_id, extraction_id AS field_ref, 1 AS version, case_id, field_name, value, confidence
    FROM extracted_fields ANTI JOIN readings USING (document_id)
    UNION ALL
    SELECT document_id, (place - 1)::VARCHAR, 2, case_id, e.entity_type, e.mention_text, e.confidence
    FROM (SELECT *, unnest(entities) AS e, generate_subscripts(entities, 1) AS place FROM readings)
    WHERE e.entity_type IS NOT NULL
),
winners AS (
    FROM (
        SELECT f.document_id, field_ref, c.* EXCLUDE (document_id) FROM fields f
        JOIN corrections c ON extraction_id = field_ref AND version = 1 AND extraction_id <> 'unknown'
        UNION ALL BY NAME
        SELECT field_ref, c.* FROM fields JOIN corrections c USING (case_id, document_id, field_name)
        WHERE extraction_id = 'unknown'
    )
    QUALIFY row_number() OVER (PARTITION BY document_id, field_ref
        ORDER BY review_timestamp DESC, request_id DESC NULLS LAST, place DESC, correction_id DESC) = 1
)
SELECT document_id, field_ref, version, f.case_id, f.field_name,
    if(review_timestamp IS NULL, f.value, corrected_value) AS value, f.value AS original_value, confidence, reviewer_id,
    review_timestamp AS corrected_at, review_id
FROM fields f LEFT JOIN winners USING (document_id, field_ref)
