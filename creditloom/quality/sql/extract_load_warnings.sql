SELECT
    file_name,
    line_no,
    kind,
    CAST(greatest(declared - len(fields), 0) AS INTEGER) AS missing_fields,
    CAST(greatest(len(fields) - declared, 0) AS INTEGER) AS surplus_fields,
    CAST(len([
        place
        FOR place IN MAP {
            'account': [1, 2], 'client': [1, 3], 'disp': [1, 2, 3], 'card': [1, 2],
            'order': [1, 2, 5], 'loan': [1, 2, 4, 5, 6], 'trans': [1, 2, 6, 7],
            'district': [1, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 16]
        }[kind]
        IF NOT regexp_full_match(
            fields[place], ' *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)? *'
        )
    ]) AS INTEGER) AS bad_numbers,
    line_text
FROM split_lines
WHERE missing_fields + surplus_fields + bad_numbers > 0
