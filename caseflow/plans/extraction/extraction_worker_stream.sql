WITH messages AS (
    SELECT DISTINCT message_id, published_at, topic,
        if(json_type(j, 'case_id') = 'VARCHAR', j ->> 'case_id', NULL) AS case_id,
        if(json_type(j, 'document_id') = 'VARCHAR', j ->> 'document_id', NULL) AS document_id,
        case_id IS NOT NULL AND document_id IS NOT NULL AND starts_with(j ->> 'gcs_uri', 'gs://') IS TRUE AS valid
    FROM (SELECT *, try(if(json_type(body) = 'OBJECT', body, NULL)) AS j FROM upload_messages)
),
attempts AS (
    SELECT *, row_number() OVER calls::INT AS attempt FROM processor_replies
    WINDOW calls AS (
        PARTITION BY document_id ORDER BY replied_at, call_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY attempt <= 5 AND count(*) FILTER (outcome IN ('ok', 'permanent')) OVER calls = 0
),
last_attempts AS (
    SELECT document_id, attempt, outcome, coalesce(len(entities), 0) AS found,
        coalesce(round(list_avg(list_transform(entities, lambda entity: entity.confidence)), 9), 0) AS score
    FROM attempts QUALIFY attempt = max(attempt) OVER (PARTITION BY document_id)
),
work AS (SELECT DISTINCT case_id, document_id FROM messages WHERE topic = 'uploaded' AND valid)
SELECT case_id, document_id,
    CASE WHEN outcome = 'ok' THEN if(score < 0.85, 'NEEDS_REVIEW', 'EXTRACTED')
         WHEN outcome = 'permanent' THEN 'FAILED'
         WHEN attempt = 5 THEN 'DEAD_LETTER'
         ELSE 'EXTRACTING' END AS result,
    coalesce(attempt, 0) AS attempts,
    CASE WHEN outcome = 'ok' THEN found END AS fields_extracted,
        CASE WHEN outcome = 'ok' THEN score END AS avg_confidence
FROM (FROM work ANTI JOIN extracted_fields USING (case_id, document_id)) LEFT JOIN last_attempts USING (document_id)
UNION ALL
SELECT case_id, document_id, 'SKIPPED', 0, NULL, NULL FROM work SEMI JOIN extracted_fields USING (case_id, document_id)
