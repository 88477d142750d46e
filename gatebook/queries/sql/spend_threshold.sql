-- The 80th percentile of non-member buyers' spend, which has at most three decimals.
SELECT any_value(threshold) AS high_value_spend, count(*) AS non_member_buyers,
       count(*) FILTER (total_spend >= threshold::DECIMAL(20, 3)) AS at_or_above
FROM (
    SELECT total_spend, round(quantile_cont(total_spend::DOUBLE, 0.8) OVER (), 3) AS threshold
    FROM fan_purchases
    WHERE games_purchased > 0 AND membership_status IS DISTINCT FROM 'Season Ticket Member'
)
