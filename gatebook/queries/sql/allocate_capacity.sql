-- Presale queues served in order.
WITH requests AS (
    SELECT *, seats - coalesce(held_seats, 0) AS open_seats
    FROM (SELECT DISTINCT * FROM seat_requests)
    LEFT JOIN seat_inventory USING (game_id, seat_section)
)
SELECT request_id, game_id, seat_section, quantity,
       (sum(quantity) OVER (PARTITION BY game_id, seat_section ORDER BY requested_at, request_id))
           ::BIGINT AS running_quantity,
       if(running_quantity <= open_seats, 'accepted', 'sold_out') AS status
FROM requests
WHERE quantity > 0 AND open_seats IS NOT NULL
UNION ALL
SELECT request_id, game_id, seat_section, quantity, NULL,
       if(quantity > 0, 'no_inventory', 'invalid')
FROM requests
WHERE quantity IS NULL OR quantity <= 0 OR open_seats IS NULL
