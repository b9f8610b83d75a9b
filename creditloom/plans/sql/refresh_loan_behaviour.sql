SELECT
    fresh.*,
    CASE
        WHEN stale.loan_id IS NULL THEN 'new'
        WHEN fresh IS DISTINCT FROM stale THEN 'changed'
        ELSE 'same'
    END AS refresh_state
FROM behaviour_after_feed AS fresh
LEFT JOIN behaviour_before_feed AS stale ON stale.loan_id = fresh.loan_id
