WITH means AS (
    SELECT
        ratio,
        CAST((CAST(sum(value) * 1000 AS HUGEINT) // count(*)) * 0.001 AS DECIMAL(24, 2)) AS mean
    FROM monthly_solvency_ratios
    UNPIVOT (value FOR ratio IN (loanpmtcovratio, solvencyratio, dpwdratio))
    GROUP BY ratio
),
filled AS (
    SELECT
        * REPLACE (
            coalesce(loanpmtcovratio, mean['loanpmtcovratio']) AS loanpmtcovratio,
            coalesce(solvencyratio, mean['solvencyratio']) AS solvencyratio,
            coalesce(dpwdratio, mean['dpwdratio']) AS dpwdratio
        )
    FROM (
        SELECT
            *,
            list_count([loanpmtcovratio, solvencyratio, dpwdratio]) AS known,
            (SELECT map(list(ratio), list(mean)) FROM means) AS mean
        FROM monthly_solvency_ratios
    )
)
SELECT
    * EXCLUDE (known, mean),
    CAST(list_count([loanpmtcovratio, solvencyratio, dpwdratio]) - known AS INTEGER) AS filled_count
FROM filled
