-- The average game's no-show percentage by day type.
SELECT day_type, count(*) AS games, avg(no_show_pct) AS mean_no_show_pct
FROM game_performance JOIN game_calendar USING (game_id)
GROUP BY day_type
