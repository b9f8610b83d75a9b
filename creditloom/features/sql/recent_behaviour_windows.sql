WITH spans AS (
    SELECT loan_id, account_id, date, unnest([30, 90, 180, 365]) AS window_days
    FROM distinct_loans
    WHERE account_id IS NOT NULL AND date IS NOT NULL
)
SELECT
    loan_id,
    window_days,
    count(trans_id) AS entries,
    count(*) FILTER (k_symbol = 'sanctionint') AS penalty_entries,
    CAST(coalesce(sum(amount) FILTER (type = 'deposit'), 0) AS BIGINT) AS inflow,
    CAST(coalesce(sum(amount) FILTER (type <> 'deposit'), 0) AS BIGINT) AS outflow,
    min(balance) AS min_balance,
    avg(balance) AS avg_balance
FROM spans
LEFT JOIN distinct_entries AS entry
    ON entry.account_id = spans.account_id
    AND entry.date BETWEEN spans.date - window_days AND spans.date - 1
GROUP BY loan_id, window_days
