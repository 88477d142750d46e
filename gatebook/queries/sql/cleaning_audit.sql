-- The rows that each cleaning rule touches.
SELECT 1 AS rule_no, 'fans' AS table_name, 'Delivered more than once' AS issue,
       count(*) - count(DISTINCT fan_id) AS rows_affected, 'Kept the earliest' AS action
FROM fans
UNION ALL
SELECT 2, 'fans', 'City not in standard form', count(*), 'Trimmed and capitalized'
FROM first_fans JOIN clean_fans USING (fan_id)
WHERE first_fans.city <> clean_fans.city
UNION ALL
SELECT 3, 'ticket_sales', 'Delivered more than once',
       count(*) - count(DISTINCT transaction_id), 'Kept the earliest'
FROM ticket_sales
UNION ALL
SELECT 4, 'ticket_sales', 'Quantity missing or not positive', count(*), 'Rejected'
FROM rejected_sales
UNION ALL
SELECT 5, 'ticket_sales', 'Channel not in standard form', count(*), 'Tidied and resolved aliases'
FROM valid_sales JOIN clean_ticket_sales USING (transaction_id)
WHERE valid_sales.purchase_channel <> clean_ticket_sales.purchase_channel
UNION ALL
SELECT 6, 'ticket_sales', 'Revenue missing', count(*), 'Priced like similar sales, if any'
FROM valid_sales
WHERE ticket_revenue IS NULL
UNION ALL
SELECT 7, 'attendance', 'Gate record without a valid sale', count(*), 'Dropped'
FROM orphan_attendance
