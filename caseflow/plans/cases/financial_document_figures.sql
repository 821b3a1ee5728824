WITH wanted AS (
    SELECT unnest(['gross_pay', 'net_pay', 'ytd_gross', 'wages', 'withholdings', 'annual_income', 'beginning_balance',
        'ending_balance']) AS field_name, false AS is_date
    UNION ALL SELECT unnest(['pay_period_start', 'pay_period_end', 'statement_date']), true
),
readings AS (
    SELECT DISTINCT ON (case_id, document_id, field_name) case_id, document_id, field_name, value
    FROM extracted_fields SEMI JOIN wanted USING (field_name)
    ORDER BY case_id, document_id, field_name, value IS NULL, confidence DESC NULLS LAST, extracted_at DESC, extraction_id
),
revisions AS (
    SELECT DISTINCT ON (case_id, document_id, field_name) case_id, document_id, field_name, correction_id, corrected_value
    FROM field_corrections SEMI JOIN readings USING (case_id, document_id)
    ORDER BY case_id, document_id, field_name, review_timestamp DESC, correction_id DESC
),
typed AS (
    SELECT case_id, document_id, field_name,
        trim(if(correction_id IS NULL, value, corrected_value), E' \t\n\f\r' || chr(11)) AS text,
        CASE WHEN NOT is_date AND regexp_full_match(text, '\$?-?(\d{1,15}|\d{1,3}(,\d{3}){1,4})(\.\d\d?)?')
            THEN regexp_replace(text, '[$,]', '', 'g')::DECIMAL(18, 2) END AS amount,
        CASE WHEN is_date AND regexp_full_match(text, '\d{4}-\d\d-\d\d') AND text >= '1900'
            THEN TRY_CAST(text AS DATE) END AS day
    FROM readings FULL JOIN revisions USING (case_id, document_id, field_name) JOIN wanted USING (field_name)
)
SELECT case_id, document_id,
    max(amount) FILTER (field_name = 'gross_pay') AS gross_pay,
    max(amount) FILTER (field_name = 'net_pay') AS net_pay,
    max(amount) FILTER (field_name = 'ytd_gross') AS ytd_gross,
    max(amount) FILTER (field_name = 'wages') AS wages,
    max(amount) FILTER (field_name = 'withholdings') AS withholdings,
    max(amount) FILTER (field_name = 'annual_income') AS annual_income,
    max(amount) FILTER (field_name = 'beginning_balance') AS beginning_balance,
    max(amount) FILTER (field_name = 'ending_balance') AS ending_balance,
    max(day) FILTER (field_name = 'pay_period_start') AS pay_period_start,
    max(day) FILTER (field_name = 'pay_period_end') AS pay_period_end,
    max(day) FILTER (field_name = 'statement_date') AS statement_date,
    coalesce(list_sort(list(field_name) FILTER (text <> '' AND amount IS NULL AND day IS NULL)), []) AS unreadable
FROM typed GROUP BY 1, 2
