WITH logs AS (SELECT DISTINCT *, try(if(json_type(payload) = 'OBJECT', payload, NULL)) AS j FROM service_logs)
SELECT log_id, logged_at, service, coalesce(upper(l.severity), 'DEFAULT') AS severity,
    CASE WHEN payload IS NULL THEN 'none' WHEN j IS NULL THEN 'text' ELSE 'json' END AS payload_kind,
    if(j IS NULL, payload, if(json_type(j, 'message') = 'VARCHAR', j ->> 'message', NULL)) AS message,
    if(json_type(j, 'case_id') = 'VARCHAR', j ->> 'case_id', NULL) AS case_id,
    if(json_type(j, 'document_id') = 'VARCHAR', j ->> 'document_id', NULL) AS document_id,
    if(json_type(j, 'pageCount') IN ('BIGINT', 'UBIGINT'), TRY_CAST(j ->> 'pageCount' AS BIGINT), NULL) AS page_count,
    (upper(l.severity) IN ('ERROR', 'CRITICAL') OR http_status >= 500) IS TRUE AS is_error
FROM logs l
