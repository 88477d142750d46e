-- What selling plans to candidates could bring.
SELECT count(*) AS plan_candidates, sum(tickets_purchased) / sum(games_purchased) AS seats_per_game,
       sum(total_spend) / sum(tickets_purchased) AS price_per_seat,
       sum(total_spend) / sum(games_purchased) * count(*) * 0.3 AS plan_gain
FROM purchase_segments
WHERE plan_candidate = 1
