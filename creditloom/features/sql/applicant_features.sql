WITH applicants AS (
    SELECT DISTINCT
        loan_id,
        gender,
        CAST(date_diff('year', birth_date, date) AS INTEGER) AS aplicant_age,
        district_id
    FROM clean_loan
    JOIN account_owners USING (account_id)
    JOIN clean_client USING (client_id)
)
SELECT * FROM applicants JOIN district_demographics USING (district_id)
