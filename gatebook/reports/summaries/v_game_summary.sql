-- Sales, scans and their rates for every game that has both sales and gate records. A quotient is
-- cut one digit beyond those that are kept and rounded as a whole number, so halves stay exact.
SELECT
    game_id,
    game_date,
    opponent,
    opponent_tier,
    weekday,
    day_type,
    game_type,
    capacity,
    sold AS tickets_sold,
    scanned AS tickets_scanned,
    revenue AS ticket_revenue,
    round(revenue * 1000BD DIV nullif(sold, 0), -1) / 1000D AS avg_ticket_price,
    round(sold * 100000BD DIV nullif(capacity, 0), -1) / 100000D AS sell_through,
    round(scanned * 100000BD DIV nullif(sold, 0), -1) / 100000D AS attendance_rate,
    round((sold - scanned) * 100000BD DIV nullif(sold, 0), -1) / 100000D AS no_show_rate,
    capacity - sold AS unsold_seats
FROM {database}.games
JOIN (
    SELECT game_id, sum(quantity) AS sold, CAST(sum(ticket_revenue) AS DECIMAL(18, 2)) AS revenue
    FROM {database}.ticket_sales
    GROUP BY game_id
) AS takings USING (game_id)
JOIN (
    SELECT game_id, sum(tickets_scanned) AS scanned FROM {database}.attendance GROUP BY game_id
) AS gates USING (game_id)
