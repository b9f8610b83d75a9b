SELECT
    account_id,
    last(trans_id ORDER BY date, trans_id) AS last_trans_id,
    max(date) AS last_date,
    last(entry.balance ORDER BY date, trans_id) AS balance,
    min(entry.balance) AS lowest_balance,
    max(date) FILTER (entry.balance < 0) AS last_negative_date
FROM clean_trans AS entry
WHERE account_id IS NOT NULL AND date IS NOT NULL AND entry.balance IS NOT NULL
GROUP BY account_id
