-- The full fan table.
SELECT fan_id, segment, plan_candidate, s.games_purchased, games_attended, s.tickets_purchased,
       tickets_scanned, round_even(attendance_rate * 10000, 0) / 10000 AS attendance_rate,
       s.total_spend, s.recency_days, r_score, f_score, m_score, rfm_score, messages_received,
       messages_opened, campaign_conversions, engagement_score, bought_first_half,
       bought_second_half
FROM purchase_segments AS s
JOIN fan_summary USING (fan_id)
JOIN fan_engagement USING (fan_id)
JOIN rfm_scores USING (fan_id)
JOIN half_season_flags USING (fan_id)
