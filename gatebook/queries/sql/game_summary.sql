-- Rates per game. Casting a quotient to ten decimals removes floating-point noise.
SELECT game_id, game_date, opponent, opponent_tier, weekday, day_type, game_type, capacity,
       sold AS tickets_sold, scanned AS tickets_scanned, revenue AS ticket_revenue,
       round((revenue / sold)::DECIMAL(38, 10), 2)::DOUBLE AS avg_ticket_price,
       round((sold / nullif(capacity, 0))::DECIMAL(38, 10), 4)::DOUBLE AS sell_through,
       round((scanned / sold)::DECIMAL(38, 10), 4)::DOUBLE AS attendance_rate,
       round((1 - scanned / sold)::DECIMAL(38, 10), 4)::DOUBLE AS no_show_rate,
       capacity - sold AS unsold_seats
FROM game_totals
WHERE sold IS NOT NULL AND gate_records IS NOT NULL
