WITH fields AS (SELECT DISTINCT * FROM extracted_fields),
scored AS (
    SELECT coalesce(round(avg(confidence), 9), 0) AS score,
        document_id IN (SELECT document_id FROM field_corrections) AS corrected
    FROM fields GROUP BY document_id
),
counts AS (
    SELECT threshold_pct,
        (SELECT count(*) FROM scored WHERE score < threshold_pct / 100) AS flagged,
        (SELECT count(*) FROM scored WHERE score < threshold_pct / 100 AND corrected) AS caught,
        (SELECT count(*) FROM scored WHERE score >= threshold_pct / 100 AND corrected) AS missed
    FROM unnest([70, 75, 80, 85, 90, 95]) candidates(threshold_pct)
)
SELECT *, flagged / nullif((SELECT count(*) FROM scored), 0) AS review_share,
    caught / nullif(caught + missed, 0) AS catch_rate
FROM counts
