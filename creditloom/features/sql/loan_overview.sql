SELECT
    holder.client_id AS c_id,
    known.account_id,
    granted.* EXCLUDE (account_id) RENAME (amount AS amt, duration AS dur, payments AS pmt),
    card_id
FROM clean_loan AS granted
LEFT JOIN cards_before_loan AS earlier ON earlier.loan_id = granted.loan_id
LEFT JOIN clean_account AS known ON known.account_id = granted.account_id
LEFT JOIN clean_disp AS holding ON holding.account_id = known.account_id
LEFT JOIN clean_client AS holder ON holder.client_id = holding.client_id
