SELECT
    whole[1] AS order_id,
    whole[2] AS account_id,
    text[3] AS bank_to,
    text[4] AS account_to,
    money[5] AS amount,
    text[6] AS k_symbol
FROM loaded_lines
WHERE kind = 'order'
