-- Responses by the recipient's segment.
SELECT segment, count(*) AS messages,
       round((100 * sum(clicked) / messages)::DECIMAL(38, 10), 1)::DOUBLE AS response_rate_pct,
       sum(converted)::BIGINT AS conversions,
       round((100 * conversions / messages)::DECIMAL(38, 10), 2)::DOUBLE AS conversion_rate_pct
FROM campaign_responses JOIN purchase_segments USING (fan_id)
GROUP BY segment
