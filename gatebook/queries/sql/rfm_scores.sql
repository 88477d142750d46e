-- Quintiles of buyers from three full sorts.
WITH ranked AS (
    SELECT fan_id, greatest(count(*) OVER () - 1, 1) AS span,
           row_number() OVER (ORDER BY last_game_date NULLS FIRST, fan_id) - 1 AS r,
           row_number() OVER (ORDER BY games_purchased, fan_id) - 1 AS f,
           row_number() OVER (ORDER BY total_spend, fan_id) - 1 AS m
    FROM fan_purchases
    WHERE games_purchased > 0
)
SELECT fan_id,
       if(span IS NULL, 0, greatest(1, ceil(5 * r / span)))::INT AS r_score,
       if(span IS NULL, 0, greatest(1, ceil(5 * f / span)))::INT AS f_score,
       if(span IS NULL, 0, greatest(1, ceil(5 * m / span)))::INT AS m_score,
       r_score + f_score + m_score AS rfm_score
FROM fan_purchases LEFT JOIN ranked USING (fan_id)
