-- One row per numeric cell of the training set.
WITH numbers AS (
    SELECT
        row_number() OVER () AS row_no,
        status AS label,
        CAST(COLUMNS(* EXCLUDE (gender)) AS DOUBLE)
    FROM training_dataset
)
SELECT * FROM numbers UNPIVOT INCLUDE NULLS (value FOR name IN (* EXCLUDE (row_no, label)))
