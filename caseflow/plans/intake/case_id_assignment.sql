WITH bodies AS (
    SELECT DISTINCT request_id, received_at, idempotency_key, try(if(json_type(body) = 'OBJECT', body, NULL)) AS j
    FROM api_requests WHERE route = 'create'
),
applications AS (
    SELECT *,
        CASE WHEN json_type(j, 'loan_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
               OR regexp_full_match(j ->> 'loan_amount', '-?[0-9]+(\.[0-9]+)?')
             THEN TRY_CAST(j ->> 'loan_amount' AS DECIMAL(38, 9)) END AS loan_amount,
        CASE WHEN j IS NULL THEN 'Malformed body'
             WHEN (j ->> 'member_id') IS NULL THEN 'Missing required field: member_id'
             WHEN (j ->> 'loan_type') IS NULL THEN 'Missing required field: loan_type'
             WHEN (j ->> 'loan_amount') IS NULL THEN 'Missing required field: loan_amount'
             WHEN loan_amount IS NULL THEN 'Invalid loan_amount' END AS error
    FROM bodies
),
owned AS (
    SELECT *, 'CU-' || year(received_at AT TIME ZONE 'UTC') || '-' AS prefix,
        if(idempotency_key IS NULL, request_id,
            first(request_id) OVER (PARTITION BY idempotency_key ORDER BY received_at, request_id)) AS owner
    FROM applications WHERE error IS NULL
),
highest AS (
    SELECT regexp_extract(case_id, '.*-') AS prefix, max(split_part(case_id, '-', 3)::BIGINT) AS number
    FROM loan_cases WHERE regexp_full_match(case_id, 'CU-[0-9]+-[0-9]{1,18}') GROUP BY 1
),
numbered AS (
    SELECT owner, prefix || printf('%05d',
        coalesce(number, 0) + row_number() OVER (PARTITION BY prefix ORDER BY received_at, request_id)) AS case_id
    FROM owned LEFT JOIN highest USING (prefix) WHERE owner = request_id
)
SELECT request_id, case_id, request_id = owner AS is_new
FROM owned JOIN numbered USING (owner)
