-- Each data line of the archived extract files with its fields. In the kinds that allow
-- enclosure, a semicolon separates only after an even number of quotes.
WITH data AS (
    SELECT
        *,
        regexp_replace(line_text, '\r$', '') AS text,
        MAP {
            'account': 4, 'client': 3, 'disp': 4, 'card': 4,
            'order': 6, 'loan': 7, 'trans': 10, 'district': 16
        }[kind] AS declared
    FROM extract_lines
    WHERE line_no > 1 AND regexp_matches(line_text, '[^\x00-\x20]')
),
marked AS (
    SELECT
        *,
        array_to_string(
            list_transform(
                string_split(text, '"'),
                lambda piece, place: if(place % 2 = 1, replace(piece, ';', chr(10)), piece)
            ),
            '"'
        ) AS one_field_per_line
    FROM data
)
SELECT
    file_name,
    line_no,
    kind,
    line_text,
    declared,
    list_transform(
        if(
            kind IN ('account', 'client', 'card'),
            list_transform(
                string_split(one_field_per_line, chr(10)),
                lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
            ),
            string_split(text, ';')
        ),
        lambda field: nullif(field, '')
    ) AS fields
FROM marked
