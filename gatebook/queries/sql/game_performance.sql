-- Games against the season. Going through text rounds a double's shortest form.
SELECT game_id, game_date, opponent, opponent_tier, weekday, game_type, tickets_sold,
       tickets_scanned, unsold_seats,
       round((100 * sell_through)::TEXT::DECIMAL(38, 20), 1)::DOUBLE AS sell_through_pct,
       round((100 * no_show_rate)::TEXT::DECIMAL(38, 20), 1)::DOUBLE AS no_show_pct,
       avg_ticket_price, ticket_revenue,
       (rank() OVER (ORDER BY ticket_revenue DESC NULLS LAST))::INT AS revenue_rank,
       round((100 * (sell_through - avg(sell_through) OVER ()))::DECIMAL(38, 10), 1)::DOUBLE
           AS sell_through_vs_avg_pts
FROM game_summary
