-- The eight unfiltered headline measures.
SELECT sum(ticket_revenue)::DECIMAL(18, 2) AS ticket_revenue,
       (SELECT sum(tickets_scanned) FROM clean_attendance) / sum(quantity) AS attendance_rate,
       sum(ticket_revenue) / sum(quantity) AS avg_ticket_price,
       sum(quantity) / (SELECT nullif(sum(capacity), 0) FROM games) AS sell_through,
       (SELECT repeat_purchase_rate FROM fan_cards WHERE rolled_up = 3) AS repeat_purchase_rate,
       (SELECT fan_retention_rate FROM fan_cards WHERE rolled_up = 3) AS fan_retention_rate,
       (SELECT sum(converted) / count(*) FROM campaign_responses) AS conversion_rate,
       (SELECT sum(engagements)::BIGINT FROM sponsorship) AS sponsor_engagements
FROM filled_sales
