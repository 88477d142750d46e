-- Totals per kind of activation.
SELECT activation_name, sponsors AS sponsors_using, seen AS impressions, engaged AS engagements,
       round((100 * engaged / nullif(seen, 0))::DECIMAL(38, 10), 3)::DOUBLE AS engagement_rate_pct,
       round(booked)::DOUBLE AS estimated_value,
       round(engaged / nullif(sponsors, 0)) AS engagements_per_sponsor
FROM (
    SELECT activation_name, count(DISTINCT sponsor_id) AS sponsors,
           sum(impressions)::BIGINT AS seen, sum(engagements)::BIGINT AS engaged,
           sum(estimated_value) AS booked
    FROM sponsorship GROUP BY ALL
)
