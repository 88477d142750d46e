-- Each fan's purchase totals with their segment and plan flag.
SELECT *,
       CASE WHEN membership_status = 'Season Ticket Member' THEN 'Season Ticket Member'
            WHEN games_purchased = 0 THEN 'Prospect'
            WHEN games_purchased = 1
                THEN if(recency_days > 60, 'Lapsed One-Time Buyer', 'First-Time Buyer')
            WHEN recency_days > 60 THEN 'At-Risk Fan'
            WHEN games_purchased >= 4
                AND total_spend >= (SELECT high_value_spend::DECIMAL(20, 3) FROM spend_threshold)
                THEN 'High-Value Fan'
            ELSE 'Repeat Attendee' END AS segment,
       (games_purchased >= 5 AND membership_status IS DISTINCT FROM 'Season Ticket Member')::INT
           AS plan_candidate
FROM fan_purchases
