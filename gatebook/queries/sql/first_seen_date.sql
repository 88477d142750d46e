-- The start of each fan's relationship.
SELECT fan_id, min(purchase_date) AS first_purchase_date,
       least(min(purchase_date), join_date) AS first_seen_date
FROM first_fans LEFT JOIN valid_sales USING (fan_id)
GROUP BY fan_id, join_date
