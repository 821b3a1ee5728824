WITH queries AS (
    SELECT *, total_bytes_processed / 1e9 AS gb_processed,
        trunc((epoch_us(end_time) - epoch_us(start_time)) / 1e6)::BIGINT AS duration_sec,
        creation_time > TIMESTAMPTZ '2025-12-30 17:00:00+00' AS last_hour
    FROM query_history WHERE creation_time > TIMESTAMPTZ '2025-12-23 18:00:00+00'
),
lists AS (
    SELECT *, 'slowest' AS list_name, duration_sec AS measure, 10 AS length FROM queries
    WHERE last_hour AND gb_processed > 1
    UNION ALL SELECT *, 'largest', total_bytes_processed, 20 FROM queries WHERE gb_processed > 1
    UNION ALL SELECT *, 'chat_slots', total_slot_ms, 10 FROM queries
    WHERE last_hour AND user_email = 'webhook@lender.example'
)
SELECT list_name, row_number() OVER (PARTITION BY list_name ORDER BY measure DESC NULLS LAST, job_id)::INT AS position,
    job_id, user_email, query_text, gb_processed, duration_sec, total_slot_ms
FROM lists QUALIFY position <= length
