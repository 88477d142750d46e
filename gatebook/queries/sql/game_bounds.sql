-- Each game's sales beside its capacity, and its scans beside its sales.
WITH sold AS (SELECT game_id, sum(quantity)::BIGINT AS n FROM valid_sales GROUP BY game_id),
scanned AS (
    SELECT game_id, coalesce(sum(tickets_scanned), 0)::BIGINT AS n
    FROM clean_attendance GROUP BY game_id
)
SELECT game_id, 'sold_over_capacity' AS rule, n AS amount, capacity AS bound
FROM sold LEFT JOIN games USING (game_id)
UNION ALL
SELECT game_id, 'scanned_over_sold', scanned.n, sold.n
FROM scanned LEFT JOIN sold USING (game_id)
