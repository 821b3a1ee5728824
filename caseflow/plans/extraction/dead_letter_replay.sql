WITH messages AS (
    SELECT DISTINCT message_id, published_at, topic,
        if(json_type(j, 'case_id') = 'VARCHAR', j ->> 'case_id', NULL) AS case_id,
        if(json_type(j, 'document_id') = 'VARCHAR', j ->> 'document_id', NULL) AS document_id,
        case_id IS NOT NULL AND document_id IS NOT NULL AND starts_with(j ->> 'gcs_uri', 'gs://') IS TRUE AS valid
    FROM (SELECT *, try(if(json_type(body) = 'OBJECT', body, NULL)) AS j FROM upload_messages)
),
checked AS (
    SELECT *, CASE
        WHEN NOT valid THEN 'invalid'
        WHEN EXISTS (FROM extracted_fields f WHERE f.case_id = d.case_id AND f.document_id = d.document_id)
            THEN 'already_extracted'
        WHEN EXISTS (FROM messages m WHERE m.topic = 'uploaded' AND m.valid AND m.case_id = d.case_id
            AND m.document_id = d.document_id AND m.published_at > d.published_at) THEN 'already_queued'
        END AS obstacle
    FROM messages d WHERE topic = 'dead_letter'
),
decided AS (
    SELECT *, coalesce(obstacle, if(
        row_number() OVER (PARTITION BY case_id, document_id, obstacle ORDER BY published_at, message_id) = 1,
        'republish', 'duplicate')) AS action
    FROM checked
)
SELECT message_id, if(valid, case_id, NULL) AS case_id, if(valid, document_id, NULL) AS document_id, action,
    CASE WHEN action = 'republish'
         THEN (row_number() OVER (PARTITION BY action ORDER BY published_at, message_id) + 99) // 100 END
             AS batch_number
FROM decided
