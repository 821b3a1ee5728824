WITH logs AS (SELECT DISTINCT *, try(if(json_type(payload) = 'OBJECT', payload, NULL)) AS j FROM service_logs)
SELECT log_id, j ->> 'case_id' AS case_id,
    row_number() OVER (same_case ORDER BY logged_at DESC, log_id DESC)::INT AS position,
    count(*) OVER same_case AS total_entries, logged_at, service, severity,
    if(json_type(j, 'document_id') = 'VARCHAR', j ->> 'document_id', NULL) AS document_id,
    if(json_type(j, 'message') = 'VARCHAR', j ->> 'message', NULL) AS message
FROM logs WHERE json_type(j, 'case_id') = 'VARCHAR'
WINDOW same_case AS (PARTITION BY j ->> 'case_id')
QUALIFY position <= 100
