SELECT
    order_id,
    count(DISTINCT trans_id) AS executions,
    CAST(count(DISTINCT date_trunc('month', date)) AS INTEGER) AS months_paid,
    min(date) AS first_date,
    max(date) AS last_date,
    CAST(date_diff('month', first_date, last_date) + 1 - months_paid AS INTEGER) AS months_missed
FROM clean_order AS standing
LEFT JOIN (FROM clean_trans WHERE operation = 'transferout' AND date IS NOT NULL) AS entry
    ON entry.account_id = standing.account_id
    AND bank = bank_to
    AND account = account_to
    AND entry.amount = round(standing.amount)
GROUP BY order_id
