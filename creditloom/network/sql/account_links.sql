-- Each two known accounts that have a holder in common.
WITH rights AS (
    SELECT account_id, client_id
    FROM clean_disp
    WHERE account_id IN (SELECT account_id FROM clean_account)
)
SELECT DISTINCT own.account_id, other.account_id AS neighbour
FROM rights AS own
JOIN rights AS other USING (client_id)
