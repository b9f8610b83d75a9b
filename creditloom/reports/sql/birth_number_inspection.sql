SELECT
    client_id,
    raw.birth_date AS birth_number,
    day AS as_plain_date,
    gender,
    cleaned.birth_date
FROM raw_client AS raw
JOIN (SELECT DISTINCT * FROM clean_client) AS cleaned USING (client_id)
LEFT JOIN booking_days ON text = raw.birth_date
