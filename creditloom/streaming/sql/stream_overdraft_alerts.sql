SELECT DISTINCT
    loan_id,
    CAST(date_trunc('month', entry.date) AS DATE) AS month_start,
    account_id,
    payments
FROM clean_loan AS granted
JOIN clean_trans AS entry USING (account_id)
WHERE balance < 0
    AND entry.date >= granted.date
    AND date_diff('month', granted.date, entry.date) <= duration
