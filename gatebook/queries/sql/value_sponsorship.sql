-- Rate-card values. An exact half cent goes to the even cent.
WITH rated AS (
    SELECT *, impressions::DECIMAL(24, 0) * rate * 0.1 + engagements * 35 AS cents
    FROM sponsorship
    LEFT JOIN (
        VALUES ('Courtside LED Signage', 12), ('Halftime Contest', 38),
               ('Social Content Series', 9), ('Mobile App Banner', 7), ('Concourse Display', 6),
               ('Fan Zone Sampling', 45)
    ) AS card(activation_name, rate) USING (activation_name)
)
SELECT sponsorship_id, rate::DECIMAL(18, 2) AS cpm,
       (if(abs(cents % 2) = 0.5, trunc(cents), round(cents)) * 0.01)::DECIMAL(18, 2) AS card_value,
       (card_value - estimated_value)::DECIMAL(18, 2) AS value_gap
FROM rated
