-- Each fan's age band and age group.
SELECT fan_id, age, age_band, coalesce(age_group, age_band) AS age_group
FROM first_fans
LEFT JOIN (
    VALUES (1, 24, '18-24'), (25, 34, '25-34'), (35, 44, '35-44'), (45, 54, '45-54'),
           (55, 64, '55-64'), (65, 200, '65+')
) AS bands(youngest, oldest, age_band) ON age BETWEEN youngest AND oldest
