WITH messages AS (
    SELECT DISTINCT message_id, published_at, topic,
        if(json_type(j, 'case_id') = 'VARCHAR', j ->> 'case_id', NULL) AS case_id,
        if(json_type(j, 'document_id') = 'VARCHAR', j ->> 'document_id', NULL) AS document_id,
        case_id IS NOT NULL AND document_id IS NOT NULL AND starts_with(j ->> 'gcs_uri', 'gs://') IS TRUE AS valid
    FROM (SELECT *, try(if(json_type(body) = 'OBJECT', body, NULL)) AS j FROM upload_messages)
),
entries AS (
    SELECT document_id, min(published_at) AS moment FROM messages
    WHERE topic = 'uploaded' AND document_id IS NOT NULL GROUP BY 1
),
endings AS (
    SELECT document_id, replied_at AS ended_at FROM processor_replies WHERE outcome IN ('ok', 'permanent')
    UNION ALL SELECT document_id, published_at FROM messages WHERE topic = 'dead_letter'
),
movements AS (
    SELECT moment, 'in' AS kind FROM entries
    UNION ALL SELECT min(ended_at), 'out' FROM entries JOIN endings USING (document_id)
        WHERE ended_at >= moment GROUP BY document_id
    UNION ALL SELECT published_at, 'dead' FROM messages WHERE topic = 'dead_letter'
),
totals AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, moment) AS minute,
        count(*) FILTER (kind = 'in') AS entered, count(*) FILTER (kind = 'out') AS finished,
        sum(entered - finished) OVER (ORDER BY minute)::BIGINT AS backlog,
        sum(count(*) FILTER (kind = 'dead')) OVER (ORDER BY minute)::BIGINT AS dead_letters
    FROM movements GROUP BY 1
)
SELECT *, backlog > 100 AS backlog_warning, dead_letters > 5 AS dead_letter_critical FROM totals
