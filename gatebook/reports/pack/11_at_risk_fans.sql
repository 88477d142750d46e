-- The call list for a retention campaign: all repeat buyers who went quiet, most valuable first.
SELECT
    fan_id,
    city,
    age_group,
    games_purchased,
    double(round(fan_segments.total_spend)) AS total_spend,
    recency_days,
    engagement_score,
    rfm_score
FROM fan_segments
JOIN fans USING (fan_id)
WHERE segment = 'At-Risk Fan'
ORDER BY fan_segments.total_spend DESC, fan_id
