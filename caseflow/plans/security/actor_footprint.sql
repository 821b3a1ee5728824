WITH logged AS (SELECT DISTINCT * FROM audit_log),
busiest AS (
    SELECT actor, (timestamp AT TIME ZONE 'UTC')::DATE AS busiest_day, count(*) AS busiest_day_events FROM logged
    GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY actor ORDER BY busiest_day_events DESC, busiest_day) = 1
),
totals AS (
    SELECT actor, count(*) AS events, count(DISTINCT case_id) AS cases, count(DISTINCT ip_address) AS addresses,
        list_sort(list(DISTINCT event_type)) AS event_types, min(timestamp) AS first_at, max(timestamp) AS last_at
    FROM logged GROUP BY 1
)
SELECT * FROM totals JOIN busiest USING (actor)
