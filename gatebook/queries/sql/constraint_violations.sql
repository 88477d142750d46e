-- Nulls in required columns, and sales values that aren't positive.
WITH nulls AS (
    UNPIVOT (
        SELECT 'fans' AS t, count(*) AS n, count(COLUMNS(* EXCLUDE (age, club_id))) FROM clean_fans
        UNION ALL BY NAME
        SELECT 'games' AS t, count(*) AS n, count(COLUMNS(* EXCLUDE (club_id))) FROM games
        UNION ALL BY NAME
        SELECT 'campaigns' AS t, count(*) AS n, count(COLUMNS(*)) FROM campaigns
        UNION ALL BY NAME
        SELECT 'ticket_sales' AS t, count(*) AS n, count(COLUMNS(* EXCLUDE (campaign_id)))
        FROM filled_sales
        UNION ALL BY NAME
        SELECT 'attendance' AS t, count(*) AS n, count(COLUMNS(*)) FROM clean_attendance
        UNION ALL BY NAME
        SELECT 'campaign_responses' AS t, count(*) AS n, count(COLUMNS(* EXCLUDE (sent_at)))
        FROM campaign_responses
        UNION ALL BY NAME
        SELECT 'sponsorship' AS t, count(*) AS n, count(COLUMNS(*)) FROM sponsorship
    ) ON COLUMNS(* EXCLUDE (t, n)) INTO NAME column_name VALUE present
)
SELECT t AS table_name, column_name, 'not_null' AS rule, n AS rows_checked,
       n - present AS violations
FROM nulls
UNION ALL
SELECT 'ticket_sales', 'quantity', 'positive', count(*), count(*) FILTER (quantity <= 0)
FROM filled_sales
UNION ALL
SELECT 'ticket_sales', 'ticket_revenue', 'positive', count(*), count(*) FILTER (ticket_revenue <= 0)
FROM filled_sales
