-- Who responds to campaigns, by the segment each recipient ended the season in.
-- Messages are totalled per fan first, so that a much-messaged fan joins as one row.
WITH recipients AS (
    SELECT fan_id, count(*) AS received, sum(clicked) AS clicked, sum(converted) AS converted
    FROM campaign_responses
    GROUP BY fan_id
)

SELECT
    segment,
    sum(received) AS messages,
    round_ratio(100 * sum(clicked), sum(received), 1) AS response_rate_pct,
    sum(converted) AS conversions,
    round_ratio(100 * sum(converted), sum(received), 2) AS conversion_rate_pct
FROM recipients
JOIN fan_segments USING (fan_id)
GROUP BY segment
ORDER BY conversion_rate_pct DESC NULLS LAST, segment
