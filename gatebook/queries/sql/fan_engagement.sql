-- Recency and the engagement score.
WITH rates AS (
    SELECT fan_id, ((SELECT max(game_date) FROM games) - last_game_date)::INT AS recency_days,
           if(games_purchased > 0, tickets_scanned / tickets_purchased, NULL) AS attendance_rate,
           if(messages_received > 0, messages_opened / messages_received, 0) AS open_rate
    FROM fan_summary
)
SELECT *,
       coalesce(round_even(100 * (0.6 * attendance_rate + 0.4 * open_rate), 0), 0)::INT
           AS engagement_score
FROM rates
