-- The size and control total of every published table and view.
SELECT object_name, if(starts_with(object_name, 'v_'), 'view', 'table') AS object_type, row_count,
       coalesce(total, 0)::DECIMAL(18, 2) AS control_total
FROM (
    SELECT 'fans', count(*), count(DISTINCT city)::DECIMAL(38, 2) FROM clean_fans
    UNION ALL SELECT 'games', count(*), sum(capacity)::DECIMAL(38, 2) FROM games
    UNION ALL SELECT 'campaigns', count(*), sum(cost) FROM campaigns
    UNION ALL SELECT 'ticket_sales', count(*), sum(ticket_revenue) FROM clean_ticket_sales
    UNION ALL SELECT 'attendance', count(*), sum(tickets_scanned)::BIGINT FROM clean_attendance
    UNION ALL SELECT 'campaign_responses', count(*), sum(converted)::BIGINT FROM campaign_responses
    UNION ALL SELECT 'sponsorship', count(*), sum(estimated_value) FROM sponsorship
    UNION ALL SELECT 'fan_segments', count(*), sum(rfm_score)::BIGINT FROM fan_segments
    UNION ALL SELECT 'v_game_summary', count(*), sum(ticket_revenue) FROM game_summary
    UNION ALL SELECT 'v_fan_summary', count(*), sum(total_spend) FROM fan_summary
) AS objects (object_name, row_count, total)
