-- Each fan's purchases, attendance and responses.
SELECT fan_id, membership_status, games_purchased, tickets_purchased,
       coalesce(attended, 0)::BIGINT AS games_attended,
       coalesce(scanned, 0)::BIGINT AS tickets_scanned, total_spend, last_game_date,
       coalesce(received, 0) AS messages_received, coalesce(opens, 0)::BIGINT AS messages_opened,
       coalesce(conversions, 0)::BIGINT AS campaign_conversions
FROM fan_purchases
LEFT JOIN (
    SELECT fan_id, sum(scanned_flag) AS attended, sum(tickets_scanned) AS scanned
    FROM clean_attendance GROUP BY fan_id
) USING (fan_id)
LEFT JOIN (
    SELECT fan_id, count(*) AS received, sum(opened) AS opens, sum(converted) AS conversions
    FROM campaign_responses GROUP BY fan_id
) USING (fan_id)
