WITH replies AS (SELECT *, time_bucket(INTERVAL 1 HOUR, replied_at) AS hour, outcome = 'ok' AS ok
    FROM processor_replies),
hours AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM replies)
SELECT hour, count(call_id) AS calls, count(*) FILTER (NOT ok) AS failed_calls,
    count(DISTINCT document_id) FILTER (ok) AS documents, coalesce(sum(page_count) FILTER (ok), 0)::BIGINT AS pages,
    coalesce(sum(len(entities)) FILTER (ok), 0)::BIGINT AS fields
FROM hours LEFT JOIN replies USING (hour) GROUP BY 1
