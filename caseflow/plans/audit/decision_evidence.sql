WITH decisions AS (
    SELECT DISTINCT event_id, case_id, j ->> 'status' AS decision, timestamp AS decided_at
    FROM (SELECT *, try(if(json_type(payload) = 'OBJECT', payload, NULL)) AS j FROM audit_log)
    WHERE event_type = 'STATUS_CHANGED' AND case_id IS NOT NULL AND (j ->> 'status') IN ('APPROVED', 'REJECTED')
),
loans AS (
    SELECT event_id, arg_max(loan_type, created_at) AS loan_type
    FROM decisions JOIN loan_cases USING (case_id) WHERE created_at <= decided_at GROUP BY 1
),
reviews AS (
    SELECT DISTINCT ON (d.event_id) d.event_id, actor AS reviewer, timestamp AS reviewed_at
    FROM decisions d JOIN audit_log a USING (case_id) WHERE event_type = 'REVIEW_COMPLETED' AND timestamp <= decided_at
    ORDER BY d.event_id, timestamp DESC, a.event_id DESC
),
files AS (
    SELECT event_id, count(DISTINCT document_id) AS n, list(document_type) AS types,
        count(DISTINCT document_id) FILTER (reviewed_at IS NULL OR uploaded_at > reviewed_at) AS unreviewed
    FROM decisions JOIN case_documents USING (case_id) LEFT JOIN reviews USING (event_id)
    WHERE uploaded_at <= decided_at GROUP BY 1
),
changes AS (
    SELECT event_id, count(DISTINCT (correction_id, review_timestamp)) AS n,
        list_sort(list(DISTINCT correction_reason) FILTER (correction_reason <> '')) AS reasons
    FROM decisions JOIN field_corrections USING (case_id) WHERE review_timestamp <= decided_at GROUP BY 1
)
SELECT decisions.*, loan_type, coalesce(files.n, 0) AS documents,
    list_filter(['drivers_license', 'paystub_recent_2'] || CASE loan_type
        WHEN 'auto' THEN ['bank_statement_30days', 'proof_of_insurance']
        WHEN 'personal' THEN ['bank_statement_60days']
        WHEN 'mortgage' THEN ['w2_2years', 'bank_statement_60days', 'tax_returns_2years']
        ELSE ['bank_statement_30days'] END, lambda type: type NOT IN coalesce(types, [])) AS missing_documents,
    reviewer, coalesce(unreviewed, 0) AS unreviewed_documents, coalesce(changes.n, 0) AS corrections,
    coalesce(reasons, []) AS reasons
FROM decisions LEFT JOIN loans USING (event_id) LEFT JOIN reviews USING (event_id)
    LEFT JOIN files USING (event_id) LEFT JOIN changes USING (event_id)
