SELECT
    loan_id,
    if(upper(status) IN ('A', 'C'), 0, 1) AS status,
    CASE
        WHEN loan_id NOT IN (SELECT loan_id FROM loan_behaviour) THEN 'no_history'
        WHEN loan_id NOT IN (SELECT loan_id FROM account_features) THEN 'no_account_features'
        WHEN loan_id NOT IN (SELECT loan_id FROM applicant_features) THEN 'no_applicant'
        WHEN reached IS NULL THEN 'no_district_ratio'
        ELSE 'included'
    END AS outcome,
    coalesce(reached, 0) AS training_rows
FROM distinct_loans
LEFT JOIN (SELECT loan_id, count(*) AS reached FROM identified_training_rows GROUP BY ALL)
    USING (loan_id)
