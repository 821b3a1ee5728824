WITH stored AS (SELECT case_id, count(DISTINCT created_at) AS n FROM loan_cases GROUP BY 1),
typed AS (
    SELECT params.case_id AS case_id, count(DISTINCT request_id) AS n
    FROM chat_requests WHERE params.case_id IS NOT NULL GROUP BY 1
)
SELECT case_id,
    CASE WHEN regexp_full_match(case_id, 'CU-[0-9]{4}-[0-9]{5}') THEN 'valid'
         WHEN regexp_full_match(case_id, 'CU-[0-9]{4}-[0-9]{6,}') THEN 'overflow'
         ELSE 'malformed' END AS verdict,
    coalesce(stored.n, 0) AS applications, coalesce(typed.n, 0) AS chat_mentions, applications > 1 AS collides
FROM stored FULL JOIN typed USING (case_id)
