-- Nulls and orphans in each foreign key.
WITH uses AS (
    SELECT 'ticket_sales' AS child_table,
           unnest(['fan_id', 'game_id', 'campaign_id']) AS child_column,
           unnest([fan_id, game_id, campaign_id]) AS id
    FROM ticket_sales
    UNION ALL
    SELECT 'attendance', unnest(['transaction_id', 'fan_id', 'game_id']),
           unnest([transaction_id, fan_id, game_id])
    FROM attendance
    UNION ALL
    SELECT 'campaign_responses', unnest(['campaign_id', 'fan_id']), unnest([campaign_id, fan_id])
    FROM campaign_responses
    UNION ALL
    SELECT 'sponsorship', 'game_id', game_id FROM sponsorship
),
known AS (
    SELECT 'fan_id' AS child_column, fan_id AS id FROM fans
    UNION SELECT 'game_id', game_id FROM games
    UNION SELECT 'campaign_id', campaign_id FROM campaigns
    UNION SELECT 'transaction_id', transaction_id FROM ticket_sales
),
declared(child_table, child_column) AS (
    SELECT 'ticket_sales', unnest(['fan_id', 'game_id', 'campaign_id'])
    UNION ALL SELECT 'attendance', unnest(['transaction_id', 'fan_id', 'game_id'])
    UNION ALL SELECT 'campaign_responses', unnest(['campaign_id', 'fan_id'])
    UNION ALL SELECT 'sponsorship', 'game_id'
)
SELECT child_table, child_column, count(uses.child_table) AS child_rows,
       child_rows - count(uses.id) AS null_rows, count(uses.id) - count(known.id) AS orphan_rows,
       count(DISTINCT uses.id) - count(DISTINCT known.id) AS orphan_values
FROM declared
LEFT JOIN uses USING (child_table, child_column)
LEFT JOIN known USING (child_column, id)
GROUP BY child_table, child_column
