WITH logs AS (SELECT DISTINCT *, try(if(json_type(payload) = 'OBJECT', payload, NULL)) AS j FROM service_logs),
usage AS (
    SELECT logged_at AS used_at,
        if(json_type(j, 'pageCount') IN ('BIGINT', 'UBIGINT'), TRY_CAST(j ->> 'pageCount' AS BIGINT), NULL)
            AS page_count
    FROM logs WHERE service = 'processor'
    UNION ALL BY NAME SELECT creation_time AS used_at, total_bytes_processed AS bytes FROM query_history
),
monthly AS (
    SELECT date_trunc('month', used_at AT TIME ZONE 'UTC')::DATE AS month,
        coalesce(sum(page_count), 0)::BIGINT AS pages,
        pages * 0.015::DOUBLE AS page_cost_usd, coalesce(sum(bytes), 0) / 1e12 AS tb_scanned,
        tb_scanned * 5 AS query_cost_usd, page_cost_usd + query_cost_usd AS total_cost_usd
    FROM usage GROUP BY 1
),
intake AS (
    SELECT date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE AS month, count(DISTINCT (case_id, created_at)) AS n
    FROM loan_cases GROUP BY 1
)
SELECT monthly.*, coalesce(n, 0) AS applications, total_cost_usd / n AS cost_per_case_usd
FROM monthly LEFT JOIN intake USING (month)
