-- Engagements by sponsor and activation.
SELECT sponsor_name,
       (sum(n) FILTER (kind = 'Courtside LED Signage'))::BIGINT AS courtside_led_signage,
       (sum(n) FILTER (kind = 'Halftime Contest'))::BIGINT AS halftime_contest,
       (sum(n) FILTER (kind = 'Social Content Series'))::BIGINT AS social_content_series,
       (sum(n) FILTER (kind = 'Mobile App Banner'))::BIGINT AS mobile_app_banner,
       (sum(n) FILTER (kind = 'Concourse Display'))::BIGINT AS concourse_display,
       (sum(n) FILTER (kind = 'Fan Zone Sampling'))::BIGINT AS fan_zone_sampling,
       (sum(n) FILTER (cpm IS NULL))::BIGINT AS other_activations,
       sum(n)::BIGINT AS all_activations
FROM (
    SELECT sponsor_name, activation_name AS kind, engagements AS n, cpm
    FROM sponsorship JOIN value_sponsorship USING (sponsorship_id)
)
GROUP BY sponsor_name
