WITH answers AS (
    SELECT * FROM (SELECT DISTINCT * FROM member_surveys WHERE score BETWEEN 0 AND 10)
    QUALIFY case_id IS NULL OR row_number() OVER (PARTITION BY case_id ORDER BY answered_at DESC, response_id DESC) = 1
)
SELECT date_trunc('month', answered_at AT TIME ZONE 'UTC')::DATE AS month, count(*) AS answers,
    count(*) FILTER (score >= 9) AS promoters, count(*) FILTER (score <= 6) AS detractors,
    100 * (promoters - detractors) / count(*) AS net_promoter_score, net_promoter_score > 60 AS meets_target
FROM answers GROUP BY 1
