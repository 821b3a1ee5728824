WITH documents AS (SELECT DISTINCT * FROM case_documents),
timed AS (
    SELECT *, (SELECT epoch_us(min(extracted_at)) FROM extracted_fields f WHERE f.document_id = d.document_id)
        - epoch_us(uploaded_at) AS micros
    FROM documents d
),
speed AS (
    SELECT document_type, count(*) AS documents, avg((status = 'FAILED')::INT) AS failed_rate,
        quantile_disc(micros, 0.95) FILTER (micros >= 0) / 1e6 AS p95_seconds
    FROM timed GROUP BY 1
),
files AS (
    SELECT document_type, count(DISTINCT file_hash_sha256) + count(*) FILTER (file_hash_sha256 IS NULL) AS n
    FROM documents GROUP BY document_type, case_id
),
resubmissions AS (SELECT document_type, avg((n > 1)::INT) AS resubmission_rate FROM files GROUP BY 1)
SELECT document_type, documents, failed_rate, resubmission_rate, p95_seconds,
    if(failed_rate >= 0.05, ['failed'], []) || if(resubmission_rate >= 0.20, ['resubmission'], [])
        || if(p95_seconds >= 30, ['speed'], []) AS missed_targets
FROM speed JOIN resubmissions USING (document_type)
