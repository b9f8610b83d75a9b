WITH typed AS (
    SELECT
        district_id,
        a2,
        a3,
        map(list(measure), list(TRY_CAST(round(number) AS INTEGER))) AS whole,
        map(list(measure), list(TRY_CAST(round(number, 2) AS DECIMAL(12, 2)))) AS rate
    FROM district_numbers
    GROUP BY line, district_id, a2, a3
)
SELECT
    district_id,
    replace(COLUMNS(['a2', 'a3']), '"', ''),
    whole['a4'] AS a4,
    whole['a5'] AS a5,
    whole['a6'] AS a6,
    whole['a7'] AS a7,
    whole['a8'] AS a8,
    whole['a9'] AS a9,
    rate['a10'] AS a10,
    whole['a11'] AS a11,
    rate['a12'] AS a12,
    rate['a13'] AS a13,
    whole['a14'] AS a14,
    whole['a15'] AS a15,
    whole['a16'] AS a16
FROM typed
