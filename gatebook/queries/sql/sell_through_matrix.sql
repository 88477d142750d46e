-- Seat-weighted sell-through by tier and stored weekday.
SELECT opponent_tier,
       max(rate) FILTER (weekday = 'Monday') AS monday,
       max(rate) FILTER (weekday = 'Tuesday') AS tuesday,
       max(rate) FILTER (weekday = 'Wednesday') AS wednesday,
       max(rate) FILTER (weekday = 'Thursday') AS thursday,
       max(rate) FILTER (weekday = 'Friday') AS friday,
       max(rate) FILTER (weekday = 'Saturday') AS saturday,
       max(rate) FILTER (weekday = 'Sunday') AS sunday,
       sum(tickets) / nullif(sum(seats), 0) AS all_days
FROM (
    SELECT opponent_tier, weekday, sum(sold) AS tickets, sum(capacity) AS seats,
           tickets / nullif(seats, 0) AS rate
    FROM game_totals GROUP BY opponent_tier, weekday
)
GROUP BY opponent_tier
