-- At-risk fans aged 25 to 44.
SELECT fan_id, row_number() OVER (ORDER BY total_spend DESC, fan_id) AS position, city,
       games_purchased, total_spend, recency_days
FROM purchase_segments JOIN clean_fans USING (fan_id)
WHERE segment = 'At-Risk Fan' AND age_group IN ('25-34', '35-44')
