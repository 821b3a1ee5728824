WITH cases AS (SELECT DISTINCT ON (case_id) * FROM loan_cases ORDER BY case_id, created_at DESC),
parsed AS (SELECT case_id, try(if(json_type(metadata) = 'OBJECT', metadata, NULL)) AS j FROM cases)
SELECT case_id,
    CASE WHEN json_type(j, 'vehicle_year') IN ('BIGINT', 'UBIGINT') OR regexp_full_match(j ->> 'vehicle_year', '[0-9]+')
         THEN TRY_CAST(j ->> 'vehicle_year' AS INT) END AS vehicle_year,
    if(json_type(j, 'vehicle_make') = 'VARCHAR', j ->> 'vehicle_make', NULL) AS vehicle_make,
    if(json_type(j, 'vehicle_model') = 'VARCHAR', j ->> 'vehicle_model', NULL) AS vehicle_model,
    CASE WHEN json_type(j, 'down_payment') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           OR regexp_full_match(j ->> 'down_payment', '-?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(j ->> 'down_payment' AS DOUBLE) END AS down_payment,
    if(json_type(j, 'referrer') = 'VARCHAR', j ->> 'referrer', NULL) AS referrer
FROM parsed
