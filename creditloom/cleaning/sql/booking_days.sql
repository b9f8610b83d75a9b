-- Every day that a six-digit date can name, with its text. Looking text up here reads it.
SELECT strftime(day, '%y%m%d') AS text, CAST(day AS DATE) AS day
FROM range(DATE '1970-01-01', DATE '2070-01-01', INTERVAL 1 DAY) AS days(day)
