-- Weekday against weekend means for the three tiers.
SELECT opponent_tier,
       avg(sell_through_pct) FILTER (day_type = 'Weekday') AS weekday_sell_through_pct,
       avg(sell_through_pct) FILTER (day_type = 'Weekend') AS weekend_sell_through_pct,
       avg(no_show_pct) FILTER (day_type = 'Weekday') AS weekday_no_show_pct,
       avg(no_show_pct) FILTER (day_type = 'Weekend') AS weekend_no_show_pct
FROM (SELECT unnest(['Marquee', 'Standard', 'Value']) AS opponent_tier)
LEFT JOIN game_performance USING (opponent_tier)
LEFT JOIN game_calendar USING (game_id)
GROUP BY opponent_tier
