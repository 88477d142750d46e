-- Feed and till sales in one numbering.
SELECT printf('T%010d', row_number() OVER (
           ORDER BY purchase_date, game_id, fan_id, source, transaction_id, line_id
       )) AS ledger_id, *
FROM (
    SELECT 'till' AS source, line_id, transaction_id, fan_id, game_id, purchase_date
    FROM ingest_box_office_csv WHERE quantity > 0
    UNION ALL
    SELECT 'feed', NULL, transaction_id, fan_id, game_id, purchase_date FROM valid_sales
)
