-- Games with their calendar attributes.
SELECT *,
       if(weekday IN ('Friday', 'Saturday', 'Sunday'), 'Weekend', 'Weekday') AS day_type,
       dayname(game_date) AS day_name,
       isodow(game_date)::INT AS day_sort,
       concat_ws(' ', strftime(game_date, '%b %d'), opponent) AS game_label,
       strftime(game_date, '%b %Y') AS month_label,
       strftime(game_date, '%Y%m')::INT AS month_sort
FROM games
