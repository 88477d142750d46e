-- Each segment's size, revenue and engagement.
SELECT segment, count(*) AS fans, round(sum(total_spend))::DOUBLE AS total_revenue,
       round((100 * sum(total_spend) / nullif(any_value(everyone), 0))::DECIMAL(38, 10), 1)::DOUBLE
           AS pct_of_revenue,
       round(avg(total_spend)::DECIMAL(38, 10), 0)::DOUBLE AS avg_spend_per_fan,
       round(avg(games_purchased)::DECIMAL(38, 10), 1)::DOUBLE AS avg_games,
       round(
           (100 * sum(tickets_scanned) / nullif(sum(tickets_purchased), 0))::DECIMAL(38, 10), 1
       )::DOUBLE AS attendance_rate_pct,
       round(avg(engagement_score)::DECIMAL(38, 10), 0)::DOUBLE AS avg_engagement_score,
       round(avg(rfm_score)::DECIMAL(38, 10), 1)::DOUBLE AS avg_rfm_score
FROM (SELECT *, sum(total_spend) OVER () AS everyone FROM fan_segments)
GROUP BY segment
