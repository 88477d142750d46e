-- Every at-risk fan.
SELECT fan_id, city, age_group, games_purchased, round(total_spend)::DOUBLE AS total_spend,
       recency_days, engagement_score, rfm_score
FROM fan_segments JOIN clean_fans USING (fan_id)
WHERE segment = 'At-Risk Fan'
