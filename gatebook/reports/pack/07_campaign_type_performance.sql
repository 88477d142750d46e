-- Which kinds of campaign pay back. Rates are ratios of sums, so large campaigns weigh more.
WITH types AS (
    SELECT
        campaign_type,
        count(*) AS campaigns,
        sum(impressions) AS impressions,
        sum(conversions) AS conversions,
        sum(cost) AS spent,
        sum(revenue_generated) AS earned
    FROM campaigns
    GROUP BY campaign_type
)

SELECT
    campaign_type,
    campaigns,
    impressions,
    conversions,
    round_ratio(100 * conversions, impressions, 2) AS conversion_rate_pct,
    double(round(spent)) AS cost,
    double(round(earned)) AS revenue_generated,
    round_ratio(earned - spent, spent, 2) AS roi
FROM types
ORDER BY roi DESC NULLS LAST, campaign_type NULLS LAST
