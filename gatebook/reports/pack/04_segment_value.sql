-- Where the revenue comes from: each segment's size, spend and engagement, non-buyers included.
WITH segments AS (
    SELECT
        segment,
        count(*) AS fans,
        sum(total_spend) AS spend,
        sum(games_purchased) AS games,
        sum(tickets_purchased) AS purchased,
        sum(tickets_scanned) AS scanned,
        sum(engagement_score) AS engagement,
        sum(rfm_score) AS rfm,
        (SELECT sum(total_spend) FROM fan_segments) AS all_spend
    FROM fan_segments
    GROUP BY segment
)

SELECT
    segment,
    fans,
    double(round(spend)) AS total_revenue,
    round_ratio(100 * spend, all_spend, 1) AS pct_of_revenue,
    round_ratio(spend, fans, 0) AS avg_spend_per_fan,
    round_ratio(games, fans, 1) AS avg_games,
    round_ratio(100 * scanned, purchased, 1) AS attendance_rate_pct,
    round_ratio(engagement, fans, 0) AS avg_engagement_score,
    round_ratio(rfm, fans, 1) AS avg_rfm_score
FROM segments
ORDER BY total_revenue DESC, segment
