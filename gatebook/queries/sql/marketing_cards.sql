-- The marketing measures for every subset of the campaign slicers.
SELECT grouping(campaign_type, channel)::INT AS rolled_up, campaign_type, channel,
       sum(sent)::BIGINT AS messages_sent, sum(clicked)::BIGINT AS clicks,
       sum(converted)::BIGINT AS conversions, sum(clicked) / sum(sent) AS response_rate,
       sum(converted) / sum(sent) AS conversion_rate, sum(cost)::DECIMAL(18, 2) AS campaign_cost,
       sum(revenue_generated)::DECIMAL(18, 2) AS campaign_revenue,
       sum(cost) / nullif(sum(conversions), 0) AS cost_per_conversion,
       coalesce(sum(revenue_generated), 0) / nullif(sum(cost), 0) - 1 AS campaign_roi
FROM campaign_totals
GROUP BY CUBE (campaign_type, channel)
HAVING count(*) > 0
