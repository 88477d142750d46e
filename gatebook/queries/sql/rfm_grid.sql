-- Buyers by recency and frequency score.
SELECT r_score,
       nullif(count(*) FILTER (f_score = 1), 0) AS f_1,
       nullif(count(*) FILTER (f_score = 2), 0) AS f_2,
       nullif(count(*) FILTER (f_score = 3), 0) AS f_3,
       nullif(count(*) FILTER (f_score = 4), 0) AS f_4,
       nullif(count(*) FILTER (f_score = 5), 0) AS f_5,
       count(*) AS buyers
FROM rfm_scores
WHERE r_score > 0
GROUP BY r_score
