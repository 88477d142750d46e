-- Expected demand and fill.
SELECT game_id,
       CASE opponent_tier WHEN 'Marquee' THEN 1.24 WHEN 'Standard' THEN 1 WHEN 'Value' THEN 0.8
           END::DOUBLE
           * [0.86, 0.86, 0.90, 0.92, 1.10, 1.16, 1.03][isodow(game_date)]
           * if(game_type <> 'Regular Season', 1.08, 1) AS demand_index,
       if(demand_index IS NULL, NULL, least(1, greatest(0.3, 0.74 * demand_index))) AS expected_fill
FROM games
