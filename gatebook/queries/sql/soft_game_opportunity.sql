-- What discounting the soft games could bring.
SELECT count(soft) AS soft_games,
       (sum(unsold_seats) FILTER (soft))::BIGINT AS soft_unsold_seats,
       100 * soft_unsold_seats / nullif(sum(unsold_seats), 0) AS soft_unsold_share_pct,
       avg((day_type = 'Weekday')::INT) FILTER (soft) AS soft_weekday_share,
       sum(ticket_revenue) FILTER (soft) / sum(tickets_sold) FILTER (soft) AS soft_price,
       soft_price * soft_unsold_seats / 5 AS soft_gain,
       min(sell_through_pct) AS min_sell_through_pct, max(sell_through_pct) AS max_sell_through_pct
FROM game_performance
JOIN game_calendar USING (game_id)
LEFT JOIN (SELECT game_id, true AS soft FROM soft_games) USING (game_id)
