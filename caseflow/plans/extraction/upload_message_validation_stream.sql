WITH delivered AS (
    SELECT message_id, try(if(json_type(body) = 'OBJECT', body, NULL)) AS j, count(*) AS deliveries
    FROM upload_messages WHERE topic = 'uploaded' GROUP BY ALL
),
assessed AS (
    SELECT *, CASE
        WHEN j IS NULL THEN 'malformed'
        WHEN json_type(j, 'case_id') IS DISTINCT FROM 'VARCHAR' THEN 'missing_case_id'
        WHEN json_type(j, 'document_id') IS DISTINCT FROM 'VARCHAR' THEN 'missing_document_id'
        WHEN json_type(j, 'gcs_uri') IS DISTINCT FROM 'VARCHAR' THEN 'missing_gcs_uri'
        WHEN NOT starts_with(j ->> 'gcs_uri', 'gs://') THEN 'invalid_uri' END AS problem
    FROM delivered
),
usable AS (
    SELECT message_id, j ->> 'case_id' AS case_id, j ->> 'document_id' AS document_id,
        coalesce(if(json_type(j, 'document_type') = 'VARCHAR', j ->> 'document_type', NULL), 'unknown')
            AS document_type,
        if(json_type(j, 'correlation_id') = 'VARCHAR', j ->> 'correlation_id', NULL) AS correlation_id,
        regexp_extract(j ->> 'gcs_uri', '^gs://([^/]*)', 1) AS bucket,
        CASE WHEN contains((j ->> 'gcs_uri')[6:], '/')
             THEN regexp_extract(j ->> 'gcs_uri', '(?s)^gs://[^/]*/(.*)', 1) END AS object_path
    FROM assessed WHERE problem IS NULL
)
SELECT * EXCLUDE (j) FROM assessed LEFT JOIN usable USING (message_id)
