-- The records of each segment's top spender and of the five weakest games.
SELECT lookup_by, table_name, record_id, fan_id, game_id, transaction_id, campaign_id, ticket_type,
       seat_section, quantity, ticket_revenue, purchase_date, purchase_channel, tickets_scanned,
       scanned_flag, opened, clicked, converted
FROM (
    SELECT 'ticket_sales' AS table_name, transaction_id AS record_id, * FROM clean_ticket_sales
    UNION ALL BY NAME
    SELECT 'attendance' AS table_name, attendance_id AS record_id, * FROM clean_attendance
    UNION ALL BY NAME
    SELECT 'campaign_responses' AS table_name, response_id AS record_id, * FROM campaign_responses
) AS records
JOIN (
    SELECT 'fan' AS lookup_by, first(fan_id ORDER BY total_spend DESC, fan_id) AS id
    FROM fan_segments
    GROUP BY segment
    UNION ALL SELECT 'game', game_id FROM lowest_sell_through
) AS asked ON id = if(lookup_by = 'fan', fan_id, game_id)
