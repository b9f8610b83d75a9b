SELECT
    whole[1] AS trans_id,
    whole[2] AS account_id,
    text[3] AS trans_date,
    text[4] AS trans_type,
    text[5] AS operation,
    whole[6] AS amount,
    whole[7] AS balance,
    text[8] AS k_symbol,
    text[9] AS bank,
    text[10] AS account
FROM loaded_lines
WHERE kind = 'trans'
