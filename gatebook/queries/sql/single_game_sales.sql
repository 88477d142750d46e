-- Valid single-game sales with a date.
SELECT transaction_id, fan_id, purchase_date, quantity
FROM valid_sales
WHERE ticket_type = 'Single Game' AND purchase_date IS NOT NULL
