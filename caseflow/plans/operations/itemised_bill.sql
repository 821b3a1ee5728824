WITH logs AS (SELECT DISTINCT *, try(if(json_type(payload) = 'OBJECT', payload, NULL)) AS j FROM service_logs),
uses(used_at, item, amount) AS (
    SELECT logged_at, service || '_requests', 1::DOUBLE FROM logs WHERE coalesce(http_status, latency_ms) IS NOT NULL
    UNION ALL
    SELECT logged_at, 'pages_read',
        if(json_type(j, 'pageCount') IN ('BIGINT', 'UBIGINT'), TRY_CAST(j ->> 'pageCount' AS BIGINT), NULL)
    FROM logs WHERE service = 'processor'
    UNION ALL SELECT creation_time, 'terabytes_scanned', total_bytes_processed / 1e12 FROM query_history
    UNION ALL SELECT uploaded_at, 'gigabytes_stored', file_size_bytes / 1e9 FROM (SELECT DISTINCT * FROM case_documents)
    UNION ALL SELECT published_at, 'messages', 1 FROM (SELECT DISTINCT * FROM upload_messages)
),
monthly AS (
    SELECT date_trunc('month', used_at AT TIME ZONE 'UTC')::DATE AS month, item, sum(amount) AS amount
    FROM uses GROUP BY 1, 2
),
lines AS (
    SELECT month,
        unnest(['api_requests', 'worker_requests', 'webhook_requests', 'pages_read', 'terabytes_scanned',
            'gigabytes_stored', 'messages']) AS item,
        unnest([8e-5, 4e-3, 6e-4, 15e-3, 5e0, 5e-2, 2e-7]) AS price
    FROM (
        SELECT unnest(generate_series(min(month), greatest(max(month), DATE '2025-12-30'), INTERVAL 1 MONTH))::DATE AS month
        FROM monthly
    )
),
metered AS (
    SELECT *, (SELECT coalesce(sum(amount), 0) FROM monthly m WHERE m.item = l.item
        AND (m.month = l.month OR m.month < l.month AND l.item = 'gigabytes_stored')) AS quantity
    FROM lines l
)
SELECT month, item, quantity, quantity * price AS cost_usd FROM metered
