-- Games more than five points below the mean sell-through.
SELECT game_id, (row_number() OVER (ORDER BY sell_through_pct, game_id))::INT AS position,
       game_date, opponent, weekday, sell_through_pct, points_below_mean, unsold_seats
FROM (
    SELECT *, avg(sell_through_pct) OVER () - sell_through_pct AS points_below_mean
    FROM game_performance
)
WHERE round(points_below_mean, 10) > 5
