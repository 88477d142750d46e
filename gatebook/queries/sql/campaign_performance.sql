-- Each campaign's rates and return.
SELECT * EXCLUDE (send_date, revenue_generated, gain),
       round((100 * clicks / nullif(impressions, 0))::DECIMAL(38, 10), 1)::DOUBLE
           AS response_rate_pct,
       round((100 * conversions / nullif(impressions, 0))::DECIMAL(38, 10), 2)::DOUBLE
           AS conversion_rate_pct,
       round(revenue_generated)::DOUBLE AS revenue_generated,
       round((cost / nullif(conversions, 0))::DECIMAL(38, 10), 2)::DOUBLE AS cost_per_conversion,
       round(gain, 2)::DOUBLE AS roi,
       (rank() OVER (ORDER BY gain DESC NULLS LAST))::INT AS roi_rank
FROM (SELECT *, (revenue_generated / nullif(cost, 0) - 1)::DECIMAL(38, 12) AS gain FROM campaigns)
