SELECT kind, text[1] AS field_1, text[2] AS field_2, text[3] AS field_3, text[4] AS field_4
FROM loaded_lines
WHERE kind IN ('account', 'client', 'card')
