-- Which kinds of sponsor activation engage the fans they reach.
WITH activations AS (
    SELECT
        activation_name,
        count(DISTINCT sponsor_id) AS sponsors_using,
        sum(impressions) AS impressions,
        sum(engagements) AS engagements,
        sum(estimated_value) AS booked
    FROM sponsorship
    GROUP BY activation_name
)

SELECT
    activation_name,
    sponsors_using,
    impressions,
    engagements,
    round_ratio(100 * engagements, impressions, 3) AS engagement_rate_pct,
    double(round(booked)) AS estimated_value,
    round_ratio(engagements, sponsors_using, 0) AS engagements_per_sponsor
FROM activations
ORDER BY engagement_rate_pct DESC NULLS LAST, activation_name NULLS LAST
