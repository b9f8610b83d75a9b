WITH RECURSIVE reached(account_id, hops, source_account_id) USING KEY (account_id) AS (
    SELECT DISTINCT account_id, 0, account_id
    FROM clean_account
    JOIN clean_loan USING (account_id)
    WHERE upper(status) IN ('B', 'D')
    UNION ALL
    SELECT neighbour, min(hops) + 1, min(source_account_id)
    FROM reached
    JOIN account_links USING (account_id)
    WHERE neighbour NOT IN (SELECT account_id FROM recurring.reached)
    GROUP BY neighbour
)
SELECT account_id, hops, source_account_id
FROM distinct_accounts
LEFT JOIN reached USING (account_id)
