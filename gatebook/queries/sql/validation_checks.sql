-- The violations of the sixteen checks.
WITH highest AS (
    SELECT if(rule = 'sold_over_capacity', 11, 12) AS check_no,
           'highest ' || if(rule = 'sold_over_capacity', 'sell-through ', 'attendance rate ')
               || round(max(100 * amount / nullif(bound, 0))::DECIMAL(38, 10), 1) || '%' AS detail
    FROM game_bounds
    GROUP BY rule
),
counts(check_no, check_name, violations) AS (
    SELECT 1, 'fan_id identifies a row of fans', count(*) - count(DISTINCT fan_id) FROM first_fans
    UNION ALL
    SELECT 2, 'game_id identifies a row of games', count(*) - count(DISTINCT game_id) FROM games
    UNION ALL
    SELECT 3, 'campaign_id identifies a row of campaigns', count(*) - count(DISTINCT campaign_id)
    FROM campaigns
    UNION ALL
    SELECT 4, 'transaction_id identifies a row of ticket_sales',
           count(*) - count(DISTINCT transaction_id)
    FROM valid_sales
    UNION ALL
    SELECT 5, 'attendance_id identifies a row of attendance',
           count(*) - count(DISTINCT attendance_id)
    FROM clean_attendance
    UNION ALL
    SELECT 6, 'response_id identifies a row of campaign_responses',
           count(*) - count(DISTINCT response_id)
    FROM campaign_responses
    UNION ALL
    SELECT 7, 'sponsorship_id identifies a row of sponsorship',
           count(*) - count(DISTINCT sponsorship_id)
    FROM sponsorship
    UNION ALL
    SELECT 8, 'Sales point to known fans and games', (SELECT count(*) FROM valid_sales) - count(*)
    FROM valid_sales SEMI JOIN fans USING (fan_id) SEMI JOIN games USING (game_id)
    UNION ALL
    SELECT 9, 'Gate records point to known sales', count(*)
    FROM clean_attendance ANTI JOIN valid_sales USING (transaction_id)
    UNION ALL
    SELECT 10, 'Gate records and sales are equal in number',
           abs(count(*) - (SELECT count(*) FROM valid_sales))
    FROM clean_attendance
    UNION ALL
    SELECT 11, 'Games sell within capacity', count(*)
    FROM game_bound_violations WHERE rule = 'sold_over_capacity'
    UNION ALL
    SELECT 12, 'Games scan no more than they sell', count(*)
    FROM game_bound_violations WHERE rule = 'scanned_over_sold'
    UNION ALL
    SELECT 13, 'Sales carry positive revenue', count(*)
    FROM filled_sales WHERE coalesce(ticket_revenue, 0) <= 0
    UNION ALL
    SELECT 14, 'Stored conversions agree with responses', count(*)
    FROM campaign_rollup WHERE conversions_gap IS DISTINCT FROM 0
    UNION ALL
    SELECT 15, 'Stored campaign revenue is within 1% of tagged sales',
           (100 * abs(tagged - booked) >= booked)::BIGINT
    FROM (SELECT coalesce(sum(revenue_generated), 0) AS booked FROM campaigns),
         (
             SELECT coalesce(sum(ticket_revenue), 0) AS tagged
             FROM filled_sales WHERE campaign_id IS NOT NULL
         )
    UNION ALL
    SELECT 16, 'Fans have exactly one segment', count(*)
    FROM first_fans ANTI JOIN purchase_segments USING (fan_id)
)
SELECT check_no, concat_ws(': ', check_name, detail) AS check_name,
       if(violations = 0, 'PASS', 'FAIL') AS result, violations
FROM counts LEFT JOIN highest USING (check_no)
