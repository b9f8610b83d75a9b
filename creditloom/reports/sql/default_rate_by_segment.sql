SELECT
    CAST(grouping(gender, agebracket, ccflag, negbalcount) AS INTEGER) AS left_out,
    gender,
    agebracket,
    ccflag,
    negbalcount,
    count(*) AS loans,
    count(*) FILTER (status = 1) AS bad_loans,
    bad_loans / loans AS default_rate
FROM corrected_training_dataset
GROUP BY CUBE (gender, agebracket, ccflag, negbalcount)
HAVING count(*) > 0
