WITH closing AS (
    SELECT account_id, date, arg_max(balance, trans_id) AS balance
    FROM clean_trans
    WHERE balance IS NOT NULL AND date IS NOT NULL
    GROUP BY account_id, date
),
periods AS (
    SELECT loan_id, account_id, granted.date AS granted_on, min(closing.date) AS first_day
    FROM distinct_loans AS granted
    JOIN closing USING (account_id)
    GROUP BY ALL
),
days AS (
    SELECT
        loan_id,
        account_id,
        CAST(unnest(range(first_day, granted_on, INTERVAL 1 DAY)) AS DATE) AS date
    FROM periods
)
SELECT
    loan_id,
    CAST(count(*) AS INTEGER) AS period_days,
    avg(balance) AS avg_daily_balance,
    CAST(count(*) FILTER (balance < 0) AS INTEGER) AS days_negative
FROM days
ASOF JOIN closing USING (account_id, date)
GROUP BY loan_id
