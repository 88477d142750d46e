-- Every campaign's measures.
SELECT campaign_id, campaign_name, campaign_type, channel, target_segment, sent AS messages_sent,
       clicked / sent AS response_rate, converted / sent AS conversion_rate, cost AS campaign_cost,
       revenue_generated AS campaign_revenue, cost / nullif(conversions, 0) AS cost_per_conversion,
       coalesce(revenue_generated, 0) / nullif(cost, 0) - 1 AS campaign_roi
FROM campaign_totals
