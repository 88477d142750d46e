-- The report's first table is the list of the weakest games.
SELECT * FROM lowest_sell_through
