-- Every campaign with the totals of its responses.
SELECT *
FROM campaigns
LEFT JOIN (
    SELECT campaign_id, count(*) AS sent, sum(clicked) AS clicked, sum(converted) AS converted
    FROM campaign_responses GROUP BY campaign_id
) USING (campaign_id)
