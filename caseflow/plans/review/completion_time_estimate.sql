WITH cases AS (SELECT DISTINCT ON (case_id) * FROM loan_cases ORDER BY case_id, created_at DESC),
queue AS (
    SELECT case_id, row_number() OVER (ORDER BY created_at, case_id) - 1 AS cases_ahead,
        created_at + INTERVAL 24 HOUR AS due_at, due_at < TIMESTAMPTZ '2025-12-30 18:00:00+00' AS overdue,
        (SELECT count(DISTINCT event_id) FROM audit_log WHERE event_type = 'REVIEW_COMPLETED'
            AND timestamp > TIMESTAMPTZ '2025-12-23 18:00:00+00' AND timestamp <= TIMESTAMPTZ '2025-12-30 18:00:00+00'
        ) AS reviews_last_week
    FROM cases WHERE status IN ('SUBMITTED', 'EXTRACTING', 'NEEDS_REVIEW', 'READY_FOR_REVIEW')
)
SELECT *, TIMESTAMPTZ '2025-12-30 18:00:00+00' + to_seconds(if(reviews_last_week = 0, 86400,
    ceil((cases_ahead + 1) * (7 * 86400 / reviews_last_week)))) AS estimated_at
FROM queue
