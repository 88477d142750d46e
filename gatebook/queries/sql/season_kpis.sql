-- The season's headline figures.
SELECT played AS home_games, sold AS tickets_sold, scanned AS tickets_scanned,
       round(revenue)::DOUBLE AS ticket_revenue,
       round((revenue / nullif(played, 0))::DECIMAL(38, 10), 0)::DOUBLE AS revenue_per_game,
       round((revenue / sold)::DECIMAL(38, 10), 2)::DOUBLE AS avg_ticket_price,
       round((100 * sold / nullif(seats, 0))::DECIMAL(38, 10), 1)::DOUBLE AS sell_through_pct,
       round((100 * scanned / sold)::DECIMAL(38, 10), 1)::DOUBLE AS attendance_rate_pct,
       round((100 - 100 * scanned / sold)::DECIMAL(38, 10), 1)::DOUBLE AS no_show_pct,
       buyers AS unique_buyers,
       round((revenue / nullif(buyers, 0))::DECIMAL(38, 10), 0)::DOUBLE AS avg_spend_per_fan,
       round((100 * converting)::DECIMAL(38, 10), 2)::DOUBLE AS campaign_conversion_pct,
       round(earned)::DOUBLE AS campaign_revenue, engaged AS sponsor_engagements,
       round(booked)::DOUBLE AS partner_value
FROM (SELECT count(*) AS played, sum(capacity) AS seats FROM games)
POSITIONAL JOIN (
    SELECT sum(quantity)::BIGINT AS sold, sum(ticket_revenue) AS revenue,
           count(DISTINCT fan_id) AS buyers
    FROM filled_sales
)
POSITIONAL JOIN (SELECT sum(tickets_scanned)::BIGINT AS scanned FROM clean_attendance)
POSITIONAL JOIN (
    SELECT sum(conversions) / nullif(sum(impressions), 0) AS converting,
           sum(revenue_generated) AS earned
    FROM campaigns
)
POSITIONAL JOIN (
    SELECT sum(engagements)::BIGINT AS engaged, sum(estimated_value) AS booked FROM sponsorship
)
