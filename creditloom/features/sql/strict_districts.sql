-- The district measures that the features use, with junk as null instead of 0.
WITH spoiled AS (
    SELECT district_id, list(measure) FILTER (junk) AS junk FROM district_numbers GROUP BY ALL
)
SELECT
    district_id,
    if('a10' IN junk, NULL, a10) AS a10,
    if('a11' IN junk, NULL, a11) AS a11,
    if('a12' IN junk, NULL, a12) AS a12,
    if('a13' IN junk, NULL, a13) AS a13,
    if('a14' IN junk, NULL, a14) AS a14
FROM clean_district
JOIN spoiled USING (district_id)
