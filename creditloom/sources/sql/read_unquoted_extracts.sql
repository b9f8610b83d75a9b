SELECT
    kind,
    text[1] AS field_1, text[2] AS field_2, text[3] AS field_3, text[4] AS field_4,
    text[5] AS field_5, text[6] AS field_6, text[7] AS field_7, text[8] AS field_8,
    text[9] AS field_9, text[10] AS field_10, text[11] AS field_11, text[12] AS field_12,
    text[13] AS field_13, text[14] AS field_14, text[15] AS field_15, text[16] AS field_16
FROM loaded_lines
WHERE kind IN ('disp', 'order', 'loan', 'trans', 'district')
