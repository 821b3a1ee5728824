WITH entries AS (
    SELECT DISTINCT *, lower(regexp_replace(activity, '^\s+|\s+$', '', 'g')) AS kind,
        CASE WHEN minutes BETWEEN 0 AND 480 THEN minutes END AS worked,
        kind = 'data_entry' AND case_id IS NOT NULL AND worked IS NOT NULL AS entering
    FROM staff_activities
),
weeks AS (
    SELECT date_trunc('week', started_at AT TIME ZONE 'UTC')::DATE AS week, coalesce(sum(worked), 0) AS minutes_worked,
        count(*) - count(worked) AS implausible, count(DISTINCT case_id) FILTER (entering) AS cases_entered,
        sum(worked) FILTER (entering) / cases_entered AS entry_minutes_per_case,
        coalesce(sum(worked) FILTER (kind IN ('underwriting', 'advising')), 0) / nullif(minutes_worked, 0)
            AS value_add_share,
        count(*) FILTER (kind = 'status_call') AS status_calls
    FROM entries GROUP BY 1
)
SELECT *, list_filter([
    CASE WHEN round(entry_minutes_per_case, 9) >= 5 THEN 'data_entry' END,
    CASE WHEN round(value_add_share, 9) <= 0.7 THEN 'value_add' END,
    CASE WHEN status_calls >= 250 THEN 'status_calls' END], lambda name: name IS NOT NULL) AS missed_targets
FROM weeks
