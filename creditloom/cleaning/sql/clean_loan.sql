SELECT
    loan_id,
    account_id,
    day AS date,
    amount,
    duration,
    payments,
    trim(replace(status, '"', ''), chr(13)) AS status
FROM raw_loan
LEFT JOIN booking_days ON text = loan_date
