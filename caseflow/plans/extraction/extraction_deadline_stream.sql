WITH messages AS (
    SELECT DISTINCT message_id, published_at, topic,
        if(json_type(j, 'case_id') = 'VARCHAR', j ->> 'case_id', NULL) AS case_id,
        if(json_type(j, 'document_id') = 'VARCHAR', j ->> 'document_id', NULL) AS document_id,
        case_id IS NOT NULL AND document_id IS NOT NULL AND starts_with(j ->> 'gcs_uri', 'gs://') IS TRUE AS valid
    FROM (SELECT *, try(if(json_type(body) = 'OBJECT', body, NULL)) AS j FROM upload_messages)
)
SELECT message_id, m.document_id, published_at, call_id IS NOT NULL AS on_time, call_id,
    (epoch_us(replied_at) - epoch_us(published_at)) // 1000 AS delay_ms
FROM messages m
LEFT JOIN processor_replies r ON r.document_id = m.document_id AND outcome = 'ok'
    AND replied_at BETWEEN published_at AND published_at + INTERVAL 300 SECOND
WHERE topic = 'uploaded' AND valid
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY replied_at, call_id) = 1
