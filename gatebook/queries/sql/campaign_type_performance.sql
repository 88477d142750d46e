-- Pooled results per campaign type.
SELECT campaign_type, n AS campaigns, sent AS impressions, won AS conversions,
       round((100 * won / nullif(sent, 0))::DECIMAL(38, 10), 2)::DOUBLE AS conversion_rate_pct,
       round(spent)::DOUBLE AS cost, round(earned)::DOUBLE AS revenue_generated,
       round((earned / nullif(spent, 0) - 1)::DECIMAL(38, 10), 2)::DOUBLE AS roi
FROM (
    SELECT campaign_type, count(*) AS n, sum(impressions)::BIGINT AS sent,
           sum(conversions)::BIGINT AS won, sum(cost) AS spent, sum(revenue_generated) AS earned
    FROM campaigns GROUP BY ALL
)
