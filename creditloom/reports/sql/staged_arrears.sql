SELECT *, CAST(least(greatest(floor(arrears * 100 / (due * 100)), 0), 3) AS INTEGER) AS stage
FROM loan_arrears_by_month
WHERE due > 0
