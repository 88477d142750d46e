-- How soon new buyers bought another game.
WITH counted AS (
    SELECT fan_id, game_id, purchase_date, first_value(game_id) OVER by_date AS first_id,
           first_value(game_date) OVER by_date AS first_date
    FROM valid_sales JOIN games USING (game_id)
    WHERE fan_id IS NOT NULL AND purchase_date IS NOT NULL AND ticket_type <> 'Season Ticket'
    WINDOW by_date AS (PARTITION BY fan_id ORDER BY game_date, game_id)
),
gaps AS (
    SELECT first_date, min(purchase_date) FILTER (game_id <> first_id) - first_date AS gap
    FROM counted GROUP BY fan_id, first_date
)
SELECT strftime(first_date, '%Y%m')::INT AS first_month, count(*) AS new_buyers,
       count(*) FILTER (gap <= 0) AS bought_ahead,
       count(*) FILTER (gap BETWEEN 1 AND 14) AS within_14_days,
       count(*) FILTER (gap > 14) AS after_14_days, count(*) - count(gap) AS no_second_game
FROM gaps
GROUP BY first_month
