WITH documents AS (SELECT DISTINCT * FROM case_documents),
first_replies AS (
    SELECT * FROM processor_replies WHERE outcome = 'ok'
    QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY replied_at, call_id) = 1
),
found AS (
    SELECT document_id, case_id, document_type, call_id, replied_at, unnest(entities) AS entity,
        (generate_subscripts(entities, 1) - 1)::INT AS position
    FROM (FROM documents ANTI JOIN extracted_fields USING (case_id, document_id)) JOIN first_replies USING (document_id)
)
SELECT document_id, position,
    'ext-' || sha256(to_json(['ext', case_id, document_id, call_id::VARCHAR]))[:32] || '-' || position AS extraction_id,
    case_id, entity.entity_type AS field_name, entity.mention_text AS value, entity.confidence AS confidence,
    coalesce(entity.page_refs[1].page, 0) AS page_number,
    CASE WHEN len(entity.page_refs[1].vertices) > 0 THEN to_json({'vertices': list_transform(
        entity.page_refs[1].vertices, lambda corner: {'x': coalesce(corner.x, 0), 'y': coalesce(corner.y, 0)}
    )})::VARCHAR END AS bounding_box,
    if(document_type IN ('drivers_license', 'passport'), 'identity', 'form') AS processor,
    replied_at AS extracted_at, false AS is_corrected
FROM found WHERE entity.entity_type IS NOT NULL
