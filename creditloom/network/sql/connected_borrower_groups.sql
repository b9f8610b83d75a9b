WITH RECURSIVE reached(origin, account_id) AS (
    SELECT account_id, account_id FROM clean_account
    UNION
    SELECT origin, neighbour FROM reached JOIN account_links USING (account_id)
)
SELECT
    origin AS account_id,
    min(reached.account_id) AS group_id,
    count(DISTINCT reached.account_id) AS group_accounts,
    count(loan_id) AS group_loans,
    count(*) FILTER (upper(status) IN ('B', 'D')) AS group_bad_loans,
    CAST(coalesce(sum(amount), 0) AS BIGINT) AS group_amount
FROM reached
LEFT JOIN distinct_loans USING (account_id)
GROUP BY origin
