WITH logs AS (SELECT DISTINCT *, try(if(json_type(payload) = 'OBJECT', payload, NULL)) AS j FROM service_logs),
usage AS (
    SELECT logged_at AS used_at,
        if(json_type(j, 'pageCount') IN ('BIGINT', 'UBIGINT'), TRY_CAST(j ->> 'pageCount' AS BIGINT), NULL)
            AS page_count
    FROM logs WHERE service = 'processor'
    UNION ALL BY NAME SELECT creation_time AS used_at, total_bytes_processed AS bytes FROM query_history
),
daily AS (
    SELECT (used_at AT TIME ZONE 'UTC')::DATE AS day,
        coalesce(sum(page_count), 0) * 0.015::DOUBLE + coalesce(sum(bytes), 0) / 1e12 * 5 AS cost_usd
    FROM usage GROUP BY 1
),
running AS (
    SELECT *, sum(cost_usd) OVER (PARTITION BY date_trunc('month', day) ORDER BY day) AS month_to_date_usd FROM daily
)
SELECT *, if(day = min(day) FILTER (month_to_date_usd >= 50) OVER same_month, [50], [])
        || if(day = min(day) FILTER (month_to_date_usd >= 90) OVER same_month, [90], []) AS crossed,
    cost_usd > 50 AS over_dev_limit, cost_usd > 500 AS over_prod_limit
FROM running WINDOW same_month AS (PARTITION BY date_trunc('month', day))
