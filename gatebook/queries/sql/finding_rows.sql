-- The row behind each best or worst finding.
WITH entries(top, runner_up, bottom, label, metric, id) AS (
    SELECT 'best_tier_day', NULL, 'worst_tier_day', opponent_tier || ' ' || lower(day_type),
           avg_sell_through_pct, NULL
    FROM tier_day_performance
    UNION ALL
    SELECT 'best_campaign', NULL, 'worst_campaign', campaign_name, roi, campaign_id
    FROM campaign_performance
    UNION ALL
    SELECT 'best_campaign_type', NULL, NULL, campaign_type, roi, NULL
    FROM campaign_type_performance
    UNION ALL
    SELECT 'top_segment_conv', 'second_segment_conv', NULL, segment, conversion_rate_pct, NULL
    FROM conversion_by_segment
    UNION ALL
    SELECT 'top_activation', NULL, 'low_activation', activation_name, engagement_rate_pct, NULL
    FROM activation_performance
    UNION ALL
    SELECT 'top_sponsor', NULL, NULL, sponsor_name, engagements, sponsor_id
    FROM sponsor_performance
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY top ORDER BY metric DESC, label, id) AS down,
           row_number() OVER (PARTITION BY top ORDER BY metric, label, id) AS up
    FROM entries
    WHERE label IS NOT NULL AND metric IS NOT NULL
)
SELECT top AS finding, label, metric, id FROM placed WHERE down = 1
UNION ALL SELECT runner_up, label, metric, id FROM placed WHERE down = 2 AND runner_up IS NOT NULL
UNION ALL SELECT bottom, label, metric, id FROM placed WHERE up = 1 AND bottom IS NOT NULL
