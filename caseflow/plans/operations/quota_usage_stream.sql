SELECT time_bucket(INTERVAL 1 MINUTE, replied_at) AS minute, count(*) AS requests,
    coalesce(sum(page_count), 0)::BIGINT AS pages,
    greatest(requests / 15, pages / 60) AS standard_usage, greatest(requests / 600, pages / 600) AS advanced_usage,
    CASE WHEN requests > 15 OR pages > 60 THEN 'exceeded' WHEN requests > 12 OR pages > 48 THEN 'warning'
         ELSE 'ok' END AS level
FROM processor_replies GROUP BY 1
