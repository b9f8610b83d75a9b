SELECT
    entry.* EXCLUDE (account),
    loan_id,
    granted.date AS ldate,
    CAST(duration / 12 AS DECIMAL(14, 4)) AS dur,
    payments,
    if(upper(status) IN ('A', 'C'), 0, 1) AS status,
    if(balance < 0, 1, 0) AS negbalflag
FROM clean_loan AS granted
JOIN clean_trans AS entry ON entry.account_id = granted.account_id AND entry.date < granted.date
