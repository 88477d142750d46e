-- The five weakest games.
SELECT (row_number() OVER (ORDER BY sell_through_pct, game_id))::INT AS position, game_id,
       strftime(game_date, '%b %d') AS date_label, opponent, weekday, sell_through_pct,
       unsold_seats, no_show_pct
FROM game_performance
WHERE sell_through_pct IS NOT NULL
QUALIFY position <= 5
