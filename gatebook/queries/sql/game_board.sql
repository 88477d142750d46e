-- Every game's measures.
SELECT game_id, game_label, opponent_tier, weekday, capacity, revenue AS ticket_revenue,
       sold AS tickets_sold, scanned AS tickets_scanned, engagements AS sponsor_engagements,
       revenue / sold AS avg_ticket_price, sold / nullif(capacity, 0) AS sell_through,
       list_sum([capacity, -sold])::BIGINT AS unsold_seats,
       list_sum([sold, -scanned])::BIGINT AS no_show_tickets,
       1 - coalesce(scanned / sold, 0) AS no_show_rate
FROM game_totals
