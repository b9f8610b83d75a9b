WITH entries AS (
    SELECT *, CAST(date_trunc('month', date) AS DATE) AS month_start
    FROM distinct_entries
    WHERE account_id IS NOT NULL AND date IS NOT NULL
),
months AS (
    SELECT
        account_id,
        CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE)
            AS month_start
    FROM entries
    GROUP BY account_id
)
SELECT
    account_id,
    month_start,
    count(trans_id) AS entries,
    CAST(coalesce(sum(amount) FILTER (type = 'deposit'), 0) AS BIGINT) AS inflow,
    CAST(coalesce(sum(amount) FILTER (type <> 'deposit'), 0) AS BIGINT) AS outflow,
    last_value(arg_max(balance, (date, trans_id)) IGNORE NULLS)
        OVER (PARTITION BY account_id ORDER BY month_start) AS closing_balance,
    min(balance) AS lowest_balance
FROM months
LEFT JOIN entries USING (account_id, month_start)
GROUP BY account_id, month_start
