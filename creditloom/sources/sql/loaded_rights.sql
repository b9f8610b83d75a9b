SELECT whole[1] AS disp_id, whole[2] AS client_id, whole[3] AS account_id, text[4] AS disp_type
FROM loaded_lines
WHERE kind = 'disp'
