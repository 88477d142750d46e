-- Each ticket type's revenue and share.
SELECT ticket_type, sum(ticket_revenue)::DECIMAL(18, 2) AS ticket_revenue,
       sum(ticket_revenue) / nullif(sum(sum(ticket_revenue)) OVER (), 0) AS revenue_share
FROM filled_sales
GROUP BY ticket_type
