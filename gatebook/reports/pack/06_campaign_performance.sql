-- Which campaigns pay back, by the marketing tool's stored totals.
SELECT
    campaign_id,
    campaign_name,
    campaign_type,
    channel,
    target_segment,
    cost,
    impressions,
    clicks,
    conversions,
    round_ratio(100 * clicks, impressions, 1) AS response_rate_pct,
    round_ratio(100 * conversions, impressions, 2) AS conversion_rate_pct,
    double(round(stored.revenue_generated)) AS revenue_generated,
    round_ratio(cost, conversions, 2) AS cost_per_conversion,
    round_ratio(stored.revenue_generated - cost, cost, 2) AS roi,
    roi_rank
FROM v_ranked_campaigns AS stored
ORDER BY roi_rank, campaign_id
