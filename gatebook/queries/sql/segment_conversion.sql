-- Conversion by segment for every subset of the campaign slicers.
SELECT segment, grouping(campaign_type, channel)::INT AS rolled_up, campaign_type, channel,
       count(*) AS messages_sent, sum(converted) / count(*) AS conversion_rate
FROM campaign_responses JOIN purchase_segments USING (fan_id) JOIN campaigns USING (campaign_id)
GROUP BY segment, CUBE (campaign_type, channel)
