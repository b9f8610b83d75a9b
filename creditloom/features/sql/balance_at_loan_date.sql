SELECT
    loan_id,
    trans_id,
    entry.date AS entry_date,
    balance,
    CAST(granted.date - entry.date AS INTEGER) AS idle_days
FROM clean_loan AS granted
LEFT JOIN clean_trans AS entry
    ON entry.account_id = granted.account_id AND entry.date < granted.date AND balance IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY entry.date DESC, trans_id DESC) = 1
