-- The halves in which each fan bought outside a plan.
SELECT fan_id, coalesce(bool_or(early), false)::INT AS bought_first_half,
       coalesce(bool_or(NOT early), false)::INT AS bought_second_half
FROM first_fans
LEFT JOIN (SELECT * FROM valid_sales WHERE ticket_type <> 'Season Ticket') USING (fan_id)
LEFT JOIN game_halves USING (game_id)
GROUP BY fan_id
