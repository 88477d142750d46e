-- Rebuilt totals against the stored ones.
SELECT campaign_id, coalesce(sent, 0) AS impressions, coalesce(clicked, 0)::BIGINT AS clicks,
       coalesce(converted, 0)::BIGINT AS conversions,
       coalesce(tagged, 0)::DECIMAL(18, 2) AS revenue,
       coalesce(sent, 0) - c.impressions AS impressions_gap,
       (coalesce(clicked, 0) - c.clicks)::BIGINT AS clicks_gap,
       (coalesce(converted, 0) - c.conversions)::BIGINT AS conversions_gap,
       (revenue - revenue_generated)::DECIMAL(18, 2) AS revenue_gap
FROM campaign_totals AS c
LEFT JOIN (
    SELECT campaign_id, sum(ticket_revenue) AS tagged FROM filled_sales GROUP BY campaign_id
) USING (campaign_id)
