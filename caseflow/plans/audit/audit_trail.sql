SELECT event_id, case_id, row_number() OVER (PARTITION BY case_id ORDER BY timestamp, event_id) AS position,
    timestamp, event_type, actor,
    CASE WHEN json_type(j, 'status') NOT IN ('OBJECT', 'ARRAY') THEN j ->> 'status' END AS status_change, ip_address
FROM (SELECT DISTINCT *, try(if(json_type(payload) = 'OBJECT', payload, NULL)) AS j FROM audit_log
    WHERE case_id IS NOT NULL)
