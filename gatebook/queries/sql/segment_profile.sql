-- Each segment's buyers.
SELECT segment, nullif(count(*) FILTER (games_purchased > 0), 0) AS buyers,
       nullif(greatest(sum(total_spend), 0), 0)::DECIMAL(18, 2) AS segment_revenue,
       segment_revenue / buyers AS avg_spend_per_fan,
       avg(games_purchased) FILTER (games_purchased > 0) AS avg_games_per_fan,
       avg(engagement_score) FILTER (games_purchased > 0) AS avg_engagement_score
FROM fan_segments
GROUP BY segment
HAVING buyers > 0 OR segment_revenue > 0
