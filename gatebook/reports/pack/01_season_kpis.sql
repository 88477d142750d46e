-- The season in one row. Every game adds its capacity, sold or not, and the campaign figures
-- are the marketing tool's stored totals.
WITH buyers AS (
    SELECT fan_id, sum(quantity) AS sold, sum(ticket_revenue) AS revenue
    FROM ticket_sales
    GROUP BY fan_id
),

-- Each table fills a column of its own, so that one aggregate totals all five.
facts (game, buyer, gate, campaign, activation) AS (
    SELECT struct(capacity), NULL, NULL, NULL, NULL FROM games
    UNION ALL
    SELECT NULL, struct(fan_id, sold, revenue), NULL, NULL, NULL FROM buyers
    UNION ALL
    SELECT NULL, NULL, struct(tickets_scanned), NULL, NULL FROM attendance
    UNION ALL
    SELECT NULL, NULL, NULL, struct(impressions, conversions, revenue_generated), NULL
    FROM campaigns
    UNION ALL
    SELECT NULL, NULL, NULL, NULL, struct(engagements, estimated_value) FROM sponsorship
),

totals AS (
    SELECT
        count(game) AS home_games,
        sum(game.capacity) AS seats,
        sum(buyer.sold) AS sold,
        sum(buyer.revenue) AS revenue,
        count(buyer.fan_id) AS unique_buyers,
        sum(gate.tickets_scanned) AS scanned,
        sum(campaign.impressions) AS impressions,
        sum(campaign.conversions) AS conversions,
        sum(campaign.revenue_generated) AS earned,
        sum(activation.engagements) AS sponsor_engagements,
        sum(activation.estimated_value) AS booked
    FROM facts
)

SELECT
    home_games,
    sold AS tickets_sold,
    scanned AS tickets_scanned,
    double(round(revenue)) AS ticket_revenue,
    round_ratio(revenue, home_games, 0) AS revenue_per_game,
    round_ratio(revenue, sold, 2) AS avg_ticket_price,
    round_ratio(100 * sold, seats, 1) AS sell_through_pct,
    round_ratio(100 * scanned, sold, 1) AS attendance_rate_pct,
    round_ratio(100 * (sold - scanned), sold, 1) AS no_show_pct,
    unique_buyers,
    round_ratio(revenue, unique_buyers, 0) AS avg_spend_per_fan,
    round_ratio(100 * conversions, impressions, 2) AS campaign_conversion_pct,
    double(round(earned)) AS campaign_revenue,
    sponsor_engagements,
    double(round(booked)) AS partner_value
FROM totals
