WITH names AS (
    SELECT column_name AS name, row_number() OVER () AS place
    FROM (DESCRIBE SELECT * EXCLUDE (gender) FROM training_dataset)
),
cells AS MATERIALIZED (FROM training_values WHERE value IS NOT NULL),
measured AS (
    SELECT
        a.name AS column_a,
        b.name AS column_b,
        count(*) AS pair_count,
        if(
            min(a.value) < max(a.value) AND min(b.value) < max(b.value),
            corr(a.value, b.value),
            NULL
        ) AS r
    FROM cells AS a
    JOIN cells AS b USING (row_no)
    GROUP BY a.name, b.name
)
SELECT
    earlier.name AS column_a,
    later.name AS column_b,
    coalesce(pair_count, 0) AS pair_count,
    if(abs(r) <= 1e-9, 0, r) AS correlation
FROM names AS earlier
JOIN names AS later ON earlier.place < later.place
LEFT JOIN measured ON column_a = earlier.name AND column_b = later.name
