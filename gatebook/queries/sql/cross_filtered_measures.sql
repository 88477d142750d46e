-- Measures by segment for fans under 35 at weekend games.
WITH chosen AS (
    SELECT fan_id, segment FROM purchase_segments JOIN first_fans USING (fan_id)
    WHERE age_group IN ('18-24', '25-34')
),
weekends AS (SELECT * FROM game_totals WHERE day_type = 'Weekend')
SELECT *, tickets_sold / nullif(capacity, 0) AS sell_through
FROM (SELECT DISTINCT segment FROM chosen)
LEFT JOIN (
    SELECT segment, sum(ticket_revenue)::DECIMAL(18, 2) AS ticket_revenue,
           sum(quantity)::BIGINT AS tickets_sold, count(DISTINCT fan_id) AS unique_buyers
    FROM filled_sales JOIN chosen USING (fan_id) SEMI JOIN weekends USING (game_id) GROUP BY ALL
) USING (segment)
LEFT JOIN (
    SELECT segment, sum(tickets_scanned)::BIGINT AS tickets_scanned
    FROM clean_attendance JOIN chosen USING (fan_id) SEMI JOIN weekends USING (game_id) GROUP BY ALL
) USING (segment)
LEFT JOIN (
    SELECT segment, count(*) AS messages_sent, sum(converted) / count(*) AS conversion_rate
    FROM campaign_responses JOIN chosen USING (fan_id) GROUP BY ALL
) USING (segment)
JOIN (
    SELECT sum(capacity)::BIGINT AS capacity, sum(engagements)::BIGINT AS sponsor_engagements,
           (SELECT sum(cost)::DECIMAL(18, 2) FROM campaigns) AS campaign_cost
    FROM weekends
) ON true
