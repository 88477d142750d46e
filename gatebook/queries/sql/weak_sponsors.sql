-- Sponsors from the least engaging.
SELECT sponsor_id, sponsor_name, engagements,
       (row_number() OVER (ORDER BY engagements, sponsor_id, sponsor_name))::INT AS position,
       position <= 2 AS lowest_two,
       5 * engagements < median(engagements::DOUBLE) OVER () AS far_below_median
FROM sponsor_performance
WHERE sponsor_id IS NOT NULL AND sponsor_name IS NOT NULL AND engagements IS NOT NULL
