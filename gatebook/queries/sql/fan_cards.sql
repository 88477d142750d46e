-- The fan measures for every subset of the fan slicers.
SELECT *, segment_revenue / buyers AS avg_spend_per_fan,
       repeat_buyers / non_member_buyers AS repeat_purchase_rate,
       retained_buyers / first_half_buyers AS fan_retention_rate
FROM (
    SELECT grouping(city, age_group)::INT AS rolled_up, city, age_group,
           nullif(count(*) FILTER (tickets_purchased > 0), 0) AS unique_buyers,
           nullif(count(*) FILTER (games_purchased > 0), 0) AS buyers,
           nullif(count(*) FILTER (games_purchased > 0 AND segment <> 'Season Ticket Member'), 0)
               AS non_member_buyers,
           nullif(count(*) FILTER (games_purchased > 1 AND segment <> 'Season Ticket Member'), 0)
               AS repeat_buyers,
           nullif(sum(bought_first_half), 0)::BIGINT AS first_half_buyers,
           nullif(sum(bought_first_half * bought_second_half), 0)::BIGINT AS retained_buyers,
           nullif(count(*) FILTER (segment = 'High-Value Fan'), 0) AS high_value_fans,
           nullif(count(*) FILTER (segment = 'At-Risk Fan'), 0) AS at_risk_fans,
           nullif(count(*) FILTER (segment = 'First-Time Buyer'), 0) AS first_time_buyers,
           nullif(sum(plan_candidate), 0)::BIGINT AS plan_candidates,
           nullif(greatest(sum(total_spend), 0), 0)::DECIMAL(18, 2) AS segment_revenue
    FROM purchase_segments JOIN half_season_flags USING (fan_id) JOIN clean_fans USING (fan_id)
    GROUP BY CUBE (city, age_group)
)
WHERE unique_buyers > 0
