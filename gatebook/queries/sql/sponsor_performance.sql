-- Totals per sponsor id and name.
SELECT sponsor_id, sponsor_name, kinds AS activations, seen AS impressions, engaged AS engagements,
       round((100 * engaged / nullif(seen, 0))::DECIMAL(38, 10), 3)::DOUBLE AS engagement_rate_pct,
       round(booked)::DOUBLE AS estimated_value,
       (rank() OVER (ORDER BY engaged DESC NULLS LAST))::INT AS engagement_rank
FROM (
    SELECT sponsor_id, sponsor_name, count(DISTINCT activation_name) AS kinds,
           sum(impressions)::BIGINT AS seen, sum(engagements)::BIGINT AS engaged,
           sum(estimated_value) AS booked
    FROM sponsorship GROUP BY ALL
)
