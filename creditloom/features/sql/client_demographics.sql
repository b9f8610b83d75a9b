SELECT * EXCLUDE (district_id)
FROM clean_client
LEFT JOIN district_demographics USING (district_id)
