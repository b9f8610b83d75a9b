SELECT whole[1] AS client_id, text[2] AS birth_date, whole[3] AS district_id
FROM loaded_lines
WHERE kind = 'client'
