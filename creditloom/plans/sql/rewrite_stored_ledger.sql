SELECT
    trans_id,
    account_id,
    day AS date,
    trans_type,
    operation,
    amount,
    balance,
    nullif(replace(COLUMNS(['k_symbol', 'bank']), '"', ''), ''),
    account
FROM raw_trans
LEFT JOIN booking_days ON text = trans_date
