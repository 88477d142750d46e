-- Sponsorship by sponsor, by activation and by both.
SELECT ['both', 'sponsor', 'activation'][grouping(sponsor_name, activation_name) + 1] AS grain,
       sponsor_name, activation_name, sum(impressions)::BIGINT AS impressions,
       sum(engagements)::BIGINT AS engagements,
       sum(engagements) / nullif(sum(impressions), 0) AS engagement_rate,
       sum(estimated_value)::DECIMAL(18, 2) AS partner_value
FROM sponsorship
GROUP BY GROUPING SETS ((sponsor_name), (activation_name), (sponsor_name, activation_name))
