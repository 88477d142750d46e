-- The ticketing measures for every subset of the game slicers.
SELECT *, ticket_revenue / tickets_sold AS avg_ticket_price,
       ticket_revenue / games_played AS revenue_per_game,
       tickets_sold / nullif(capacity, 0) AS sell_through,
       tickets_scanned / tickets_sold AS attendance_rate,
       list_sum([capacity, -tickets_sold])::BIGINT AS unsold_seats,
       list_sum([tickets_sold, -tickets_scanned])::BIGINT AS no_show_tickets,
       1 - coalesce(attendance_rate, 0) AS no_show_rate
FROM (
    SELECT grouping(opponent_tier, day_type, month_label)::INT AS rolled_up, opponent_tier,
           day_type, month_label, count(*) AS games_played, sum(capacity)::BIGINT AS capacity,
           sum(revenue)::DECIMAL(18, 2) AS ticket_revenue, sum(sold)::BIGINT AS tickets_sold,
           sum(scanned)::BIGINT AS tickets_scanned
    FROM game_totals
    GROUP BY CUBE (opponent_tier, day_type, month_label)
    HAVING count(*) > 0
)
