WITH logs AS (SELECT DISTINCT *, try(if(json_type(payload) = 'OBJECT', payload, NULL)) AS j FROM service_logs),
usage AS (
    SELECT logged_at AS used_at,
        if(json_type(j, 'pageCount') IN ('BIGINT', 'UBIGINT'), TRY_CAST(j ->> 'pageCount' AS BIGINT), NULL)
            AS page_count
    FROM logs WHERE service = 'processor'
    UNION ALL BY NAME SELECT creation_time AS used_at, total_bytes_processed AS bytes FROM query_history
)
SELECT (used_at AT TIME ZONE 'UTC')::DATE AS day, coalesce(sum(page_count), 0)::BIGINT AS pages,
    coalesce(sum(bytes), 0) / 1e12 AS tb_scanned, pages * 0.015::DOUBLE + tb_scanned * 5 AS cost_usd
FROM usage GROUP BY 1
