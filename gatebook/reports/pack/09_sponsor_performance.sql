-- What each sponsor got from the season. Two spellings of a name stay apart, to be noticed.
SELECT
    sponsor_id,
    sponsor_name,
    activations,
    impressions,
    engagements,
    round_ratio(100 * engagements, impressions, 3) AS engagement_rate_pct,
    double(round(estimated_value)) AS estimated_value,
    engagement_rank
FROM v_ranked_sponsors
ORDER BY engagement_rank, sponsor_id NULLS LAST, sponsor_name NULLS LAST
