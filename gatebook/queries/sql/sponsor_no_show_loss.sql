-- What in-arena activations lose to the tickets that were sold but not scanned.
SELECT sponsor_id, sponsor_name, count(shortfall) AS measured_rows,
       count(*) - count(shortfall) AS unmeasured_rows,
       coalesce(sum(engagements) FILTER (shortfall IS NOT NULL), 0)::BIGINT
           AS delivered_engagements,
       coalesce(sum(impressions * shortfall), 0) AS lost_impressions,
       coalesce(sum(engagements * shortfall), 0) AS lost_engagements,
       coalesce(sum(estimated_value * shortfall), 0) AS lost_value,
       coalesce(sum(engagements * shortfall) FILTER (position > 0), 0) AS soft_lost_engagements,
       coalesce(sum(estimated_value * shortfall) FILTER (position > 0), 0) AS soft_lost_value
FROM sponsorship
LEFT JOIN (
    SELECT game_id, greatest((tickets_sold - tickets_scanned) / tickets_scanned, 0) AS shortfall
    FROM game_summary
    WHERE tickets_scanned > 0
) AS crowds USING (game_id)
LEFT JOIN soft_games USING (game_id)
WHERE activation_name IN ('Halftime Contest', 'Concourse Display', 'Fan Zone Sampling')
GROUP BY sponsor_id, sponsor_name
