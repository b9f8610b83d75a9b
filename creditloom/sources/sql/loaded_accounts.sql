SELECT whole[1] AS account_id, whole[2] AS district_id, text[3] AS frequency, text[4] AS datedate
FROM loaded_lines
WHERE kind = 'account'
