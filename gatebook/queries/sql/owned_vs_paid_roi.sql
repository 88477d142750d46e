-- The pooled return of owned and paid channels.
SELECT if(channel IN ('Email', 'SMS', 'Push'), 'owned', 'paid') AS channel_group,
       count(*) AS campaigns, sum(cost)::DECIMAL(18, 2) AS cost,
       sum(round(revenue_generated))::DECIMAL(18, 2) AS revenue,
       (revenue - sum(cost)) / nullif(sum(cost), 0) AS roi
FROM campaigns
GROUP BY channel_group
