-- The average game by tier and day type.
SELECT opponent_tier, day_type, count(*) AS games,
       round((100 * avg(sell_through))::DECIMAL(38, 10), 1)::DOUBLE AS avg_sell_through_pct,
       round((100 * avg(no_show_rate))::DECIMAL(38, 10), 1)::DOUBLE AS avg_no_show_pct,
       round(avg(avg_ticket_price)::DECIMAL(38, 10), 2)::DOUBLE AS avg_ticket_price,
       round(avg(ticket_revenue)::DECIMAL(38, 10), 0)::DOUBLE AS avg_ticket_revenue,
       round(avg(unsold_seats)::DECIMAL(38, 10), 0)::DOUBLE AS avg_unsold_seats
FROM game_summary
GROUP BY ALL
