WITH documents AS (SELECT DISTINCT * FROM case_documents),
messages AS (
    SELECT DISTINCT message_id, published_at, topic,
        if(json_type(j, 'case_id') = 'VARCHAR', j ->> 'case_id', NULL) AS case_id,
        if(json_type(j, 'document_id') = 'VARCHAR', j ->> 'document_id', NULL) AS document_id,
        case_id IS NOT NULL AND document_id IS NOT NULL AND starts_with(j ->> 'gcs_uri', 'gs://') IS TRUE AS valid
    FROM (SELECT *, try(if(json_type(body) = 'OBJECT', body, NULL)) AS j FROM upload_messages)
),
stuck AS (
    SELECT *, CASE
        WHEN EXISTS (FROM messages m WHERE m.document_id = d.document_id AND topic = 'dead_letter') THEN 'dead_lettered'
        WHEN EXISTS (FROM messages m WHERE m.document_id = d.document_id) THEN 'unfinished'
        ELSE 'never_published' END AS reason
    FROM documents d ANTI JOIN extracted_fields USING (case_id, document_id)
    WHERE status IN ('UPLOADED', 'EXTRACTING')
        AND uploaded_at < TIMESTAMPTZ '2025-12-30 18:00:00+00' - INTERVAL 600 SECOND
)
SELECT document_id, case_id,
    (epoch_us(TIMESTAMPTZ '2025-12-30 18:00:00+00') - epoch_us(uploaded_at)) // 1000000 AS waiting_seconds, reason,
    CASE WHEN reason = 'never_published' THEN to_json(struct_pack(case_id, document_id, gcs_uri, document_type,
        "timestamp" := strftime(uploaded_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ'),
        correlation_id := 'req-' || sha256(to_json(['req', 'requeue', document_id]))[:32]))::VARCHAR END AS message
FROM stuck
