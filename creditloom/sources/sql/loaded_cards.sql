SELECT whole[1] AS card_id, whole[2] AS disp_id, text[3] AS card_type, text[4] AS issued
FROM loaded_lines
WHERE kind = 'card'
