-- Repeated keys with their copies and distinct versions.
SELECT 'fans' AS table_name, fan_id AS key_value, count(*) AS copies,
       count(DISTINCT (
           age_group, city, acquisition_channel, membership_status, join_date, age, club_id
       )) AS versions
FROM fans GROUP BY fan_id HAVING count(*) > 1
UNION ALL
SELECT 'ticket_sales', transaction_id, count(*),
       count(DISTINCT (
           fan_id, game_id, ticket_type, seat_section, quantity, ticket_revenue, purchase_date,
           purchase_channel, campaign_id
       ))
FROM ticket_sales GROUP BY transaction_id HAVING count(*) > 1
UNION ALL
SELECT 'attendance', transaction_id, count(*),
       count(DISTINCT (fan_id, game_id, tickets_scanned, scanned_flag))
FROM attendance GROUP BY transaction_id HAVING count(transaction_id) > 1
