-- Valid sales, with missing revenue filled from the exact median unit price.
WITH keyed AS (
    SELECT *, 1 AS depth, [game_id, seat_section, ticket_type] AS peers FROM valid_sales
    WHERE game_id IS NOT NULL AND seat_section IS NOT NULL AND ticket_type IS NOT NULL
    UNION ALL
    SELECT *, 2, [seat_section] FROM valid_sales WHERE seat_section IS NOT NULL
),
middle AS (
    SELECT peers, (ticket_revenue::DECIMAL(38, 2) * 100)::HUGEINT AS c, quantity::HUGEINT AS q,
           row_number() OVER (PARTITION BY peers ORDER BY c / q) AS place
    FROM keyed
    WHERE ticket_revenue IS NOT NULL
    QUALIFY 2 * place - count(*) OVER (PARTITION BY peers) BETWEEN 0 AND 2
),
medians AS (
    SELECT peers,
           arg_min(c, place) * arg_max(q, place) + arg_max(c, place) * arg_min(q, place) AS top,
           2 * arg_min(q, place) * arg_max(q, place) AS bottom
    FROM middle
    GROUP BY peers
),
quotients AS (
    SELECT transaction_id, depth, sign(top) AS direction, abs(top) * quantity // bottom AS whole,
           2 * (abs(top) * quantity % bottom) - bottom AS past_half
    FROM keyed JOIN medians USING (peers)
    WHERE ticket_revenue IS NULL
),
fills AS (
    SELECT transaction_id,
           arg_min(direction * (whole + (past_half + whole % 2 > 0)::INT), depth) AS fill
    FROM quotients
    GROUP BY transaction_id
)
SELECT valid_sales.* REPLACE (
    coalesce(ticket_revenue, try_cast(fill::DECIMAL(30, 0) * 0.01 AS DECIMAL(18, 2)))
        AS ticket_revenue
)
FROM valid_sales LEFT JOIN fills USING (transaction_id)
