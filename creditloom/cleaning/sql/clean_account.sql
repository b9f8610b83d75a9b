SELECT
    account_id,
    district_id,
    if(upper(frequency) IN ('POPLATEK MESICNE', 'POPLATEK TYDNE'), 'monthly', 'aftertrx')
        AS frequency,
    day AS date
FROM raw_account
LEFT JOIN booking_days ON text = datedate
