WITH logs AS (SELECT DISTINCT *, try(if(json_type(payload) = 'OBJECT', payload, NULL)) AS j FROM service_logs),
waits AS (
    SELECT event_type, (epoch_us(min(timestamp)) - epoch_us(started_at)) / 1e6 AS seconds
    FROM audit_log JOIN (
        SELECT case_id, min(timestamp) AS started_at FROM audit_log WHERE event_type = 'CASE_CREATED' GROUP BY 1
    ) USING (case_id)
    WHERE timestamp >= started_at GROUP BY case_id, event_type, started_at
),
documents AS (
    SELECT DISTINCT *, (SELECT epoch_us(min(extracted_at)) FROM extracted_fields f WHERE f.document_id = d.document_id)
        - epoch_us(uploaded_at) AS micros
    FROM case_documents d
),
files AS (
    SELECT count(DISTINCT file_hash_sha256) + count(*) FILTER (file_hash_sha256 IS NULL) AS n
    FROM documents GROUP BY document_type, case_id
),
fields AS (
    SELECT DISTINCT extraction_id,
        extraction_id IN (SELECT extraction_id FROM field_corrections WHERE extraction_id <> 'unknown')
        OR (case_id, document_id, field_name) IN (
            SELECT (case_id, document_id, field_name) FROM field_corrections WHERE extraction_id = 'unknown'
        ) AS corrected
    FROM extracted_fields
),
trails AS (
    SELECT coalesce(types, []) AS seen,
        'CASE_CREATED' IN seen AND (status = 'SUBMITTED' OR 'DOCUMENT_UPLOADED' IN seen)
        AND (status NOT IN ('READY_FOR_DECISION', 'APPROVED', 'REJECTED') OR 'REVIEW_COMPLETED' IN seen) AS complete
    FROM (SELECT case_id, arg_max(status, created_at) AS status FROM loan_cases GROUP BY 1)
    LEFT JOIN (SELECT case_id, list(DISTINCT event_type) AS types FROM audit_log GROUP BY 1) USING (case_id)
),
sessions AS (
    SELECT bool_or(tag = 'escalate_to_human') AS escalated
    FROM chat_requests WHERE session_id IS NOT NULL GROUP BY session_id HAVING bool_or(tag = 'get_case_status')
),
costs AS (
    SELECT date_trunc('month', logged_at AT TIME ZONE 'UTC') AS month,
        15e-3 * if(json_type(j, 'pageCount') IN ('BIGINT', 'UBIGINT'), TRY_CAST(j ->> 'pageCount' AS BIGINT), 0) AS usd
    FROM logs WHERE service = 'processor'
    UNION ALL
    SELECT date_trunc('month', creation_time AT TIME ZONE 'UTC'), 5e-12 * coalesce(total_bytes_processed, 0)
    FROM query_history
),
billed_cases AS (
    SELECT DISTINCT case_id, created_at FROM loan_cases
    WHERE date_trunc('month', created_at AT TIME ZONE 'UTC') IN (SELECT month FROM costs)
),
sheets AS (
    SELECT DISTINCT *, lower(regexp_replace(activity, '^\s+|\s+$', '', 'g')) AS kind,
        CASE WHEN minutes BETWEEN 0 AND 480 THEN minutes END AS worked,
        date_trunc('week', started_at AT TIME ZONE 'UTC') AS week
    FROM staff_activities
),
answers AS (
    SELECT * FROM (SELECT DISTINCT * FROM member_surveys WHERE score BETWEEN 0 AND 10)
    QUALIFY case_id IS NULL OR row_number() OVER (PARTITION BY case_id ORDER BY answered_at DESC, response_id DESC) = 1
),
checks AS (SELECT DISTINCT * FROM exam_checks),
indicators(indicator, value, comparison, target) AS (
    SELECT 'mean_first_response_seconds', avg(seconds), '<', 6e2 FROM waits WHERE event_type = 'EXTRACTION_COMPLETED'
    UNION ALL SELECT 'mean_review_seconds', avg(seconds), '<', 172800 FROM waits WHERE event_type = 'REVIEW_COMPLETED'
    UNION ALL SELECT 'document_p95_seconds', quantile_disc(micros, 0.95) / 1e6, '<', 30 FROM documents WHERE micros >= 0
    UNION ALL SELECT 'failed_extraction_rate', avg((status = 'FAILED')::INT), '<', 0.05 FROM documents
    UNION ALL SELECT 'resubmission_rate', avg((n > 1)::INT), '<', 0.2 FROM files
    UNION ALL SELECT 'field_error_rate', avg(corrected::INT), '<', 0.03 FROM fields
    UNION ALL SELECT 'complete_audit_share', avg(complete::INT), '>=', 1 FROM trails
    UNION ALL SELECT 'self_service_rate', 1 - avg(escalated::INT), '>', 0.5 FROM sessions
    UNION ALL SELECT 'api_availability', avg((http_status < 500)::INT), '>', 0.995 FROM logs WHERE service = 'api'
    UNION ALL SELECT 'chat_p95_ms', quantile_disc(latency_ms, 0.95), '<', 2000 FROM logs WHERE service = 'webhook'
    UNION ALL SELECT 'usd_per_1000_cases', 1000 * sum(usd) / nullif((SELECT count(*) FROM billed_cases), 0), '<=', 500
    FROM costs
    UNION ALL SELECT 'entry_minutes_per_case', sum(worked) / count(DISTINCT (case_id, week)), '<', 5
    FROM sheets WHERE kind = 'data_entry' AND case_id IS NOT NULL AND worked IS NOT NULL
    UNION ALL SELECT 'value_add_share',
        sum(if(kind IN ('underwriting', 'advising'), worked, 0)) / nullif(sum(worked), 0), '>', 0.7 FROM sheets
    UNION ALL SELECT 'weekly_status_calls', sum((kind = 'status_call')::INT) / count(DISTINCT week), '<', 250 FROM sheets
    UNION ALL SELECT 'net_promoter_score', 100 * avg((score >= 9)::INT - (score <= 6)::INT), '>', 60 FROM answers
    UNION ALL SELECT 'findings_per_exam', sum((passed IS FALSE)::INT) / count(DISTINCT exam_id), '<=', 0 FROM checks
    UNION ALL SELECT 'compliance_score', avg(passed::INT), '>', 0.95 FROM checks
)
SELECT *, CASE comparison WHEN '<' THEN value < target WHEN '<=' THEN value <= target
    WHEN '>' THEN value > target ELSE value >= target END AS met
FROM indicators
