-- Each district statistic as a number, and whether its text was junk.
SELECT
    line,
    district_id,
    a2,
    a3,
    measure,
    trim(text, ' ' || chr(13)) AS bare,
    NOT regexp_full_match(bare, '([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)?') AS junk,
    if(junk, 0, TRY_CAST(bare AS DECIMAL(38, 18))) AS number
FROM (SELECT row_number() OVER () AS line, * FROM raw_district)
UNPIVOT INCLUDE NULLS (text FOR measure IN (* EXCLUDE (line, district_id, a2, a3)))
