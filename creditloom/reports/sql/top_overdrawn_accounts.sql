SELECT
    district_id,
    CAST(row_number() OVER (PARTITION BY district_id ORDER BY min(balance), account_id) AS INTEGER)
        AS place,
    account_id,
    min(balance) AS lowest_balance,
    count(*) AS negative_entries
FROM distinct_entries
JOIN distinct_accounts USING (account_id)
WHERE balance < 0 AND district_id IS NOT NULL
GROUP BY district_id, account_id
QUALIFY place <= 10
