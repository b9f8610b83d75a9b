SELECT
    trans_id,
    account_id,
    date,
    lag(trans_id) OVER booked AS previous_trans_id,
    exact_balance AS balance,
    CAST(
        lag(exact_balance) OVER booked + if(type = 'deposit', exact_amount, -exact_amount)
        AS DECIMAL(14, 2)
    ) AS expected_balance,
    CAST(exact_balance - expected_balance AS DECIMAL(14, 2)) AS difference
FROM (SELECT DISTINCT * FROM ledger_records WHERE feed_id IS NULL)
WHERE account_id IS NOT NULL AND date IS NOT NULL
WINDOW booked AS (PARTITION BY account_id ORDER BY date, trans_id)
QUALIFY difference <> 0
