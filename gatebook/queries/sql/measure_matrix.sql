-- The price per ticket by section and day type.
SELECT seat_section,
       sum(ticket_revenue) FILTER (day_type = 'Weekday')
           / sum(quantity) FILTER (day_type = 'Weekday') AS "Weekday",
       sum(ticket_revenue) FILTER (day_type = 'Weekend')
           / sum(quantity) FILTER (day_type = 'Weekend') AS "Weekend",
       sum(ticket_revenue) / sum(quantity) AS total
FROM filled_sales LEFT JOIN game_calendar USING (game_id)
GROUP BY seat_section
HAVING total IS NOT NULL
