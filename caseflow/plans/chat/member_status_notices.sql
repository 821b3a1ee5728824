WITH cases AS (
    SELECT DISTINCT ON (case_id) case_id, nullif(trim(member_contact_email, ' '), '') AS email,
        nullif(trim(member_contact_phone, ' '), '') AS phone
    FROM loan_cases ORDER BY case_id, created_at DESC
),
status_events AS (
    SELECT DISTINCT event_id, case_id, timestamp, j ->> 'status' AS status,
        CASE WHEN status = 'SUBMITTED' THEN 'has been received'
             WHEN status IN ('EXTRACTING', 'NEEDS_REVIEW', 'READY_FOR_REVIEW') THEN 'is under review'
             WHEN status = 'READY_FOR_DECISION' THEN 'has been reviewed and awaits our decision'
             WHEN status = 'APPROVED' THEN 'has been approved'
             WHEN status = 'REJECTED' THEN 'could not be approved' ELSE 'is in progress' END AS phrase
    FROM (SELECT *, try(if(json_type(payload) = 'OBJECT', payload, NULL)) AS j FROM audit_log)
    WHERE event_type IN ('CASE_CREATED', 'STATUS_CHANGED') AND json_type(j, 'status') = 'VARCHAR'
)
SELECT event_id, case_id, timestamp, status,
    CASE WHEN email IS NOT NULL THEN 'email' WHEN phone IS NOT NULL THEN 'sms' END AS channel,
    coalesce(email, phone) AS address, 'Your application ' || case_id || ' ' || phrase || '.' AS message
FROM status_events JOIN cases USING (case_id)
QUALIFY phrase IS DISTINCT FROM lag(phrase) OVER (PARTITION BY case_id ORDER BY timestamp, event_id)
