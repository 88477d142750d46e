-- Whether each game is in the season's first half.
SELECT game_id, 2 * row_number() OVER (ORDER BY game_date, game_id) <= count(*) OVER () AS early
FROM games
