SELECT user_email, count(*) AS queries, sum(total_bytes_processed) / 1e12 AS tb_scanned,
    5 * tb_scanned AS estimated_cost_usd
FROM query_history WHERE creation_time > TIMESTAMPTZ '2025-12-23 18:00:00+00'
GROUP BY 1 ORDER BY tb_scanned DESC
