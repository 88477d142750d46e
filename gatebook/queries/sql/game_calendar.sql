-- Each game's labels and sort keys.
SELECT game_id, game_date, day_type, day_name, day_sort, game_label, month_label, month_sort
FROM labelled_games
