WITH numbered AS (
    SELECT
        *,
        sum(if(balance >= 0, 1, 0)) OVER booked AS spell,
        lead(date) OVER booked AS next_date
    FROM distinct_entries
    WHERE account_id IS NOT NULL AND date IS NOT NULL AND balance IS NOT NULL
    WINDOW booked AS (PARTITION BY account_id ORDER BY date, trans_id)
)
SELECT
    account_id,
    first(trans_id ORDER BY date, trans_id) AS first_trans_id,
    min(date) AS start_date,
    last(next_date ORDER BY date, trans_id) AS end_date,
    CAST(end_date - start_date AS INTEGER) AS days_overdrawn,
    count(*) AS entries,
    min(balance) AS lowest_balance
FROM numbered
WHERE balance < 0
GROUP BY account_id, spell
