SELECT
    whole[1] AS district_id,
    text[2] AS a2, text[3] AS a3, text[4] AS a4, text[5] AS a5, text[6] AS a6,
    text[7] AS a7, text[8] AS a8, text[9] AS a9, text[10] AS a10, text[11] AS a11,
    text[12] AS a12, text[13] AS a13, text[14] AS a14, text[15] AS a15, text[16] AS a16
FROM loaded_lines
WHERE kind = 'district'
