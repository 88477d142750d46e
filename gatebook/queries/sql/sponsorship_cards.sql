-- The sponsorship measures for every subset of the sponsor slicers.
SELECT grouping(sponsor_name, opponent_tier)::INT AS rolled_up, sponsor_name, opponent_tier,
       nullif(count(DISTINCT sponsor_id), 0) AS active_partners,
       sum(impressions)::BIGINT AS impressions, sum(engagements)::BIGINT AS engagements,
       sum(engagements) / nullif(sum(impressions), 0) AS engagement_rate,
       sum(estimated_value)::DECIMAL(18, 2) AS partner_value
FROM sponsorship LEFT JOIN games USING (game_id)
GROUP BY CUBE (sponsor_name, opponent_tier)
HAVING count(*) > 0
