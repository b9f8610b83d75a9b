-- Each row lists its references as pairs of a table's name and an id.
WITH RECURSIVE all_rows (table_name, id, undated, parents) AS (
    SELECT 'account', account_id, date IS NULL, [{name: 'district', id: district_id}]
    FROM clean_account
    UNION ALL
    SELECT 'client', client_id, false, [{name: 'district', id: district_id}] FROM clean_client
    UNION ALL
    SELECT
        'disp', disp_id, false, [{name: 'client', id: client_id}, {name: 'account', id: account_id}]
    FROM clean_disp
    UNION ALL
    SELECT 'card', card_id, issued IS NULL, [{name: 'disp', id: disp_id}] FROM clean_card
    UNION ALL
    SELECT 'order', order_id, false, [{name: 'account', id: account_id}] FROM clean_order
    UNION ALL
    SELECT 'loan', loan_id, date IS NULL, [{name: 'account', id: account_id}] FROM clean_loan
    UNION ALL
    SELECT 'trans', trans_id, date IS NULL, [{name: 'account', id: account_id}] FROM clean_trans
    UNION ALL
    SELECT 'district', district_id, false, [] FROM clean_district
),
links AS (SELECT DISTINCT table_name, id, unnest(parents) AS parent FROM all_rows),
faults AS (
    SELECT table_name, id, 1 AS place, 'no_date' AS fault FROM all_rows WHERE undated
    UNION ALL
    SELECT table_name, id, 2, 'null_reference' FROM links WHERE parent.id IS NULL
    UNION ALL
    SELECT table_name, id, 3, 'unknown_reference'
    FROM links
    ANTI JOIN all_rows AS known ON known.table_name = parent.name AND known.id = parent.id
),
rejected AS (
    SELECT * FROM faults
    UNION
    SELECT links.table_name, links.id, 4, 'rejected_parent'
    FROM links
    JOIN rejected ON rejected.table_name = parent.name AND rejected.id = parent.id
),
first_faults AS (SELECT table_name, id, arg_min(fault, place) AS fault FROM rejected GROUP BY ALL),
judged AS (
    SELECT
        table_name,
        id,
        row_number() OVER (PARTITION BY table_name, id) AS copy,
        if(copy > 1, 'repeat', coalesce(fault, 'published')) AS outcome
    FROM all_rows
    LEFT JOIN first_faults USING (table_name, id)
)
SELECT table_name, outcome, count(*) AS row_count, CAST(sum(id) AS DECIMAL(38, 0)) AS id_total
FROM judged
GROUP BY ALL
