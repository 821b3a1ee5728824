WITH cases AS (SELECT DISTINCT ON (case_id) * FROM loan_cases ORDER BY case_id, created_at DESC),
logged AS (SELECT DISTINCT * FROM audit_log),
suspects AS (
    SELECT actor FROM logged WHERE event_type = 'CASE_EXPORTED'
    QUALIFY count(*) OVER (PARTITION BY actor ORDER BY epoch_us(timestamp) RANGE 3599999999 PRECEDING) > 100
)
SELECT actor, member_id, count(DISTINCT case_id) AS cases, count(*) AS accesses,
    min(timestamp) AS first_at, max(timestamp) AS last_at,
    bool_or(case_id IN (SELECT case_id FROM extracted_fields WHERE field_name = 'ssn' AND value IS NOT NULL))
        AS ssn_exposed
FROM logged JOIN cases USING (case_id) WHERE actor IN (FROM suspects) GROUP BY 1, 2
