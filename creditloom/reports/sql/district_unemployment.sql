SELECT
    district_id,
    un95,
    un96,
    CAST(count(*) FILTER (junk AND measure IN ('a12', 'a13')) AS INTEGER) AS junk_rates,
    (
        SELECT count(DISTINCT client_id)
        FROM raw_client AS resident
        WHERE resident.district_id = home.district_id
    ) AS residents
FROM district_demographics AS home
JOIN district_numbers USING (district_id)
GROUP BY district_id, un95, un96
