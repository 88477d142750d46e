-- The latest of every sale's touches.
SELECT transaction_id, fan_id, campaign_id, response_id,
       count(*) OVER (PARTITION BY transaction_id) AS touches,
       (purchase_date - make_timestamp(epoch_us(sent_at))::DATE)::INT AS days_since_touch
FROM single_game_sales
JOIN campaign_responses USING (fan_id)
JOIN campaign_windows USING (campaign_id)
WHERE clicked = 1 AND days_since_touch >= 0
    AND purchase_date BETWEEN start_date AND coalesce(end_date, purchase_date)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY sent_at DESC, response_id DESC) = 1
