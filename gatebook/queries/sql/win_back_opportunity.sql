-- What winning back at-risk fans could bring.
SELECT count(spend) AS at_risk_fans, coalesce(sum(spend), 0)::DOUBLE AS at_risk_revenue,
       avg(spend) AS at_risk_avg_spend, at_risk_revenue * 0.15 AS at_risk_recover,
       count(*) FILTER (segment = 'First-Time Buyer') AS first_time_buyers
FROM (
    SELECT segment, if(segment = 'At-Risk Fan', total_spend, NULL) AS spend FROM purchase_segments
)
