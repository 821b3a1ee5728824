WITH cases AS (SELECT DISTINCT ON (case_id) * FROM loan_cases ORDER BY case_id, created_at DESC),
profiles AS (
    SELECT member_id, first_name, last_name, address, coalesce(len(accounts), 0)::INT AS account_count,
        coalesce(list_sum(list_transform(accounts, lambda account: account.balance)), 0)::DECIMAL(28, 2)
            AS total_balance
    FROM member_profiles
)
SELECT case_id, c.member_id, p.member_id IS NOT NULL AS member_found, p.* EXCLUDE (member_id)
FROM cases c LEFT JOIN profiles p ON c.member_id = p.member_id
