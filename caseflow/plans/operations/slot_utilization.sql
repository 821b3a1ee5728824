WITH spans AS (
    SELECT total_slot_ms, epoch_us(start_time) AS began, greatest(epoch_us(end_time), began + 1) AS ended
    FROM query_history WHERE end_time >= start_time AND total_slot_ms IS NOT NULL
),
hours AS (SELECT *, unnest(range(floor(began / 3.6e9)::BIGINT * 3600000000, ended, 3600000000)) AS start FROM spans)
SELECT make_timestamp(start) AT TIME ZONE 'UTC' AS hour, count(*) AS queries,
    sum(total_slot_ms * ((least(ended, start + 3600000000) - greatest(began, start)) / (ended - began))) / 3.6e6
        AS busy_slots,
    busy_slots / 100 AS utilization, utilization > 0.9 AS warning
FROM hours GROUP BY start
