-- Games above their capacity or their sales, or without either.
SELECT *, amount - bound AS excess
FROM game_bounds
WHERE game_id IS NOT NULL AND (bound IS NULL OR amount > bound)
