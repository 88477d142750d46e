-- Rate-card prices. An exact half cent goes to the even cent.
WITH priced AS (
    SELECT transaction_id, ticket_revenue,
           CASE seat_section WHEN 'Courtside & Premium' THEN 395 WHEN 'Lower Level' THEN 138
                WHEN 'Club Level' THEN 176 WHEN 'Upper Level' THEN 44 END AS base,
           CASE opponent_tier WHEN 'Marquee' THEN 1.45 WHEN 'Standard' THEN 1.00
                WHEN 'Value' THEN 0.80 END * if(day_type = 'Weekend', 1.08, 0.96) AS by_game,
           base * CASE ticket_type WHEN 'Season Ticket' THEN 0.8 WHEN 'Single Game' THEN by_game
                       WHEN 'Group' THEN by_game * 0.85 END AS price,
           price::DECIMAL(38, 6) * quantity * 100 AS cents
    FROM valid_sales LEFT JOIN labelled_games USING (game_id)
)
SELECT transaction_id, price::DOUBLE AS list_price,
       (if(cents % 2 = 0.5, trunc(cents), round(cents)) * 0.01)::DECIMAL(18, 2) AS list_revenue,
       (ticket_revenue - list_revenue)::DECIMAL(18, 2) AS revenue_gap
FROM priced
