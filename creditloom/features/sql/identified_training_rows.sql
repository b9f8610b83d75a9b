-- The standard training set, with the loan that each row stems from.
SELECT
    behaviour.*,
    CAST(cards_before_loan.loan_id IS NOT NULL AS INTEGER) AS ccflag,
    opening.* EXCLUDE (loan_id),
    gender,
    aplicant_age,
    CAST(1 + list_sum([CAST(aplicant_age > top AS INTEGER) FOR top IN [17, 24, 34, 44, 54, 64]])
        AS INTEGER) AS agebracket,
    home.gds,
    home.urbanratio,
    applicant.avgsal,
    home.avgunemprate,
    applicant.selfemprate
FROM applicant_features AS applicant
JOIN district_debt_service AS home USING (district_id)
JOIN account_features AS opening USING (loan_id)
JOIN loan_behaviour AS behaviour USING (loan_id)
LEFT JOIN cards_before_loan USING (loan_id)
