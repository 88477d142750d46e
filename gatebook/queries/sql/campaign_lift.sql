-- Purchases of messaged and unmessaged eligible fans.
WITH outcomes AS (
    SELECT campaign_id,
           EXISTS (
               SELECT 1 FROM campaign_responses AS r
               WHERE r.campaign_id = a.campaign_id AND r.fan_id = a.fan_id
           ) AS messaged,
           EXISTS (
               SELECT 1 FROM single_game_sales AS s
               WHERE s.fan_id = a.fan_id
                   AND purchase_date BETWEEN start_date AND coalesce(end_date, purchase_date)
           ) AS bought
    FROM campaign_audiences AS a JOIN campaign_windows USING (campaign_id)
)
SELECT campaign_id, count(*) FILTER (messaged) AS messaged_fans,
       count(*) FILTER (messaged AND bought) AS messaged_buyers,
       count(*) FILTER (NOT messaged) AS holdout_fans,
       count(*) FILTER (NOT messaged AND bought) AS holdout_buyers,
       messaged_buyers / nullif(messaged_fans, 0) - holdout_buyers / nullif(holdout_fans, 0) AS lift
FROM campaign_windows LEFT JOIN outcomes USING (campaign_id)
GROUP BY campaign_id
