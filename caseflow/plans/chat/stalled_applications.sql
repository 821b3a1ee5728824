WITH cases AS (
    SELECT DISTINCT ON (case_id) *, nullif(trim(member_contact_email, ' '), '') AS email,
        nullif(trim(member_contact_phone, ' '), '') AS phone
    FROM loan_cases ORDER BY case_id, created_at DESC
),
uploads AS (SELECT case_id, max(uploaded_at) AS uploaded_at, list(document_type) AS types FROM case_documents GROUP BY 1),
checked AS (
    SELECT *, greatest(created_at, uploaded_at) AS last_activity_at,
        (epoch_us(TIMESTAMPTZ '2025-12-30 18:00:00+00') - epoch_us(last_activity_at)) // 86400000000 AS idle_days,
        list_filter(['drivers_license', 'paystub_recent_2'] || CASE loan_type
            WHEN 'auto' THEN ['bank_statement_30days', 'proof_of_insurance']
            WHEN 'personal' THEN ['bank_statement_60days']
            WHEN 'mortgage' THEN ['w2_2years', 'bank_statement_60days', 'tax_returns_2years']
            ELSE ['bank_statement_30days'] END, lambda type: type NOT IN coalesce(types, [])) AS missing_documents
    FROM cases LEFT JOIN uploads USING (case_id)
    WHERE status NOT IN ('APPROVED', 'REJECTED')
)
SELECT case_id, status, last_activity_at, idle_days, missing_documents,
    CASE WHEN email IS NOT NULL THEN 'email' WHEN phone IS NOT NULL THEN 'sms' END AS channel,
    coalesce(email, phone) AS address,
    'To go on with application ' || case_id || ' we still need: ' || array_to_string([CASE type
        WHEN 'drivers_license' THEN 'Driver''s License'
        WHEN 'paystub_recent_2' THEN 'Recent Paystubs (2 most recent)'
        WHEN 'bank_statement_30days' THEN 'Bank Statement (last 30 days)'
        WHEN 'bank_statement_60days' THEN 'Bank Statement (last 60 days)'
        WHEN 'w2_2years' THEN 'W-2 Forms (last 2 years)'
        WHEN 'tax_returns_2years' THEN 'Tax Returns (last 2 years)'
        ELSE 'Proof of Insurance' END FOR type IN missing_documents], ', ') || '.' AS reminder
FROM checked WHERE idle_days >= 3 AND len(missing_documents) > 0
