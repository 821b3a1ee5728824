SELECT DISTINCT case_id, created_at, member_id, loan_type, loan_amount, status,
    'XXX-XX-' || right(ssn, 4) AS ssn_masked,
    member_contact_email, member_contact_phone
FROM loan_cases LEFT JOIN member_profiles USING (member_id)
