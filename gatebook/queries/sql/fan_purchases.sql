-- Each fan's purchase totals and recency.
SELECT fan_id, membership_status, count(DISTINCT game_id) AS games_purchased,
       coalesce(sum(quantity), 0)::BIGINT AS tickets_purchased,
       coalesce(sum(ticket_revenue), 0)::DECIMAL(18, 2) AS total_spend,
       max(game_date) AS last_game_date,
       ((SELECT max(game_date) FROM games) - max(game_date))::INT AS recency_days
FROM first_fans LEFT JOIN filled_sales USING (fan_id) LEFT JOIN games USING (game_id)
GROUP BY fan_id, membership_status
