-- Eligible fans, from every pair of a campaign and an earlier sale.
SELECT campaign_id, f.fan_id, count(purchase_date) AS prior_purchases,
       max(purchase_date) AS last_purchase_date
FROM campaign_windows
JOIN first_fans AS f USING (club_id)
LEFT JOIN single_game_sales AS s ON s.fan_id = f.fan_id AND purchase_date < start_date
GROUP BY campaign_id, f.fan_id, target_segment, start_date, membership_status
HAVING CASE target_segment
    WHEN 'Prospects' THEN membership_status = 'Non-Member' AND prior_purchases = 0
    WHEN 'Past Buyers' THEN prior_purchases >= 1
    WHEN 'Lapsed Buyers' THEN start_date - last_purchase_date > 45
    WHEN 'Frequent Buyers' THEN prior_purchases >= 3
END
