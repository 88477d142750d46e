-- The call list for plan offers: all non-members who buy many games, most valuable first.
SELECT
    fan_id,
    city,
    age_group,
    segment,
    games_purchased,
    tickets_purchased,
    double(round(candidates.total_spend)) AS total_spend,
    round_ratio(candidates.total_spend, tickets_purchased, 2) AS avg_price_paid,
    engagement_score,
    spend_decile
FROM v_ranked_candidates AS candidates
JOIN fans USING (fan_id)
ORDER BY spend_position
