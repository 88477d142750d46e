-- Each feed's size before and after cleaning.
SELECT 'fans' AS table_name, count(*) AS raw_rows, count(DISTINCT fan_id) AS clean_rows FROM fans
UNION ALL SELECT 'games', count(*), count(*) FROM games
UNION ALL SELECT 'campaigns', count(*), count(*) FROM campaigns
UNION ALL SELECT 'ticket_sales', count(*), (SELECT count(*) FROM valid_sales) FROM ticket_sales
UNION ALL SELECT 'attendance', count(*), (SELECT count(*) FROM clean_attendance) FROM attendance
UNION ALL SELECT 'campaign_responses', count(*), count(*) FROM campaign_responses
UNION ALL SELECT 'sponsorship', count(*), count(*) FROM sponsorship
