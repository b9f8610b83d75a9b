-- Each data line's declared fields as text, as whole numbers and as money. Junk counts as 0.
SELECT
    kind,
    fields[:declared] AS text,
    list_transform(
        text,
        lambda field: CASE
            WHEN regexp_full_match(field, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                THEN TRY_CAST(field AS DECIMAL(38, 18))
            WHEN trim(field, ' ') <> '' THEN 0
        END
    ) AS number,
    list_transform(number, lambda n: TRY_CAST(round(n) AS BIGINT)) AS whole,
    list_transform(number, lambda n: TRY_CAST(round(n, 2) AS DECIMAL(12, 2))) AS money
FROM split_lines
