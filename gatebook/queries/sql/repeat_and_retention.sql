-- Non-member buyers who came back.
SELECT count(*) AS non_member_buyers,
       count(*) FILTER (games_purchased > 1) AS repeat_buyers,
       round((100 * repeat_buyers / nullif(non_member_buyers, 0))::DECIMAL(38, 10), 1)::DOUBLE
           AS repeat_purchase_rate_pct,
       count(*) FILTER (bought_first_half = 1) AS first_half_buyers,
       count(*) FILTER (bought_first_half + bought_second_half = 2) AS retained,
       round((100 * retained / nullif(first_half_buyers, 0))::DECIMAL(38, 10), 1)::DOUBLE
           AS retention_rate_pct
FROM purchase_segments JOIN half_season_flags USING (fan_id)
WHERE segment NOT IN ('Prospect', 'Season Ticket Member')
