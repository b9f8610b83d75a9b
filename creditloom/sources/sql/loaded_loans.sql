SELECT
    whole[1] AS loan_id,
    whole[2] AS account_id,
    text[3] AS loan_date,
    whole[4] AS amount,
    TRY_CAST(whole[5] AS INTEGER) AS duration,
    money[6] AS payments,
    text[7] AS status
FROM loaded_lines
WHERE kind = 'loan'
