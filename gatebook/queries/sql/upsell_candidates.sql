-- Every plan candidate with their spend decile.
SELECT fan_id, city, age_group, segment, games_purchased, tickets_purchased,
       round(spend)::DOUBLE AS total_spend,
       round((spend / tickets_purchased)::DECIMAL(38, 10), 2)::DOUBLE AS avg_price_paid,
       engagement_score, (ntile(10) OVER (ORDER BY spend DESC, fan_id))::INT AS spend_decile
FROM (SELECT * RENAME (total_spend AS spend) FROM fan_segments WHERE plan_candidate = 1)
JOIN clean_fans USING (fan_id)
