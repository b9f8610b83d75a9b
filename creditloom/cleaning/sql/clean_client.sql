WITH birthdays AS (
    SELECT
        printf('%02d%02d%02d', year(day) % 100, month(day) + unnest([0, 50]), day(day)) AS number,
        CAST(day AS DATE) AS day
    FROM range(DATE '1900-01-01', DATE '2000-01-01', INTERVAL 1 DAY) AS days(day)
)
SELECT
    client_id,
    if(regexp_full_match(birth_date[3:4], '1[3-9]|[2-9][0-9]'), 'f', 'm') AS gender,
    day AS birth_date,
    district_id
FROM raw_client
LEFT JOIN birthdays ON number = raw_client.birth_date[1:6]
