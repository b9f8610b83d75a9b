SELECT
    district_id,
    a10 AS urbanratio,
    a11 AS avgsal,
    a12 AS un95,
    a13 AS un96,
    CAST(a14 * 0.001 AS DECIMAL(13, 3)) AS selfemprate
FROM clean_district
