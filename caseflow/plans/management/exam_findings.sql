SELECT exam_id, min(checked_at) AS began_at, count(*) FILTER (passed) AS passes,
    count(*) FILTER (NOT passed) AS findings, count(*) - count(passed) AS undecided,
    coalesce(list_sort(list(DISTINCT topic) FILTER (NOT passed AND topic IS NOT NULL)), []) AS topics,
    passes / nullif(count(passed), 0) AS compliance_score, compliance_score > 0.95 AS meets_target
FROM (SELECT DISTINCT * FROM exam_checks) GROUP BY 1
