-- Members who use under three quarters of their tickets.
SELECT fan_id, tickets_purchased, tickets_scanned, attendance_rate, total_spend,
       count(*) OVER () AS low_usage_members,
       (sum(total_spend) OVER ())::DECIMAL(18, 2) AS revenue_held
FROM fan_segments
WHERE segment = 'Season Ticket Member' AND attendance_rate < 0.75
