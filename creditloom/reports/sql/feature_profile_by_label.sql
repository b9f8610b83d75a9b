SELECT
    name AS feature,
    label AS status,
    count(value) AS value_count,
    count(*) - count(value) AS null_count,
    min(value) AS min_value,
    max(value) AS max_value,
    avg(value) AS mean_value,
    median(value) AS median_value,
    stddev_samp(value) AS stddev_value
FROM training_values
WHERE name <> 'status'
GROUP BY name, label
