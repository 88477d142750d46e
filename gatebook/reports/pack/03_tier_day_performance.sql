-- What drives demand: the average game by opponent tier and day type. Every game weighs the
-- same. Rates are summed as decimals so that the means don't depend on the order of the rows.
WITH slots AS (
    SELECT
        opponent_tier,
        day_type,
        CAST(sell_through AS DECIMAL(18, 4)) AS filled,
        CAST(no_show_rate AS DECIMAL(18, 4)) AS unused,
        CAST(avg_ticket_price AS DECIMAL(18, 2)) AS price,
        ticket_revenue,
        unsold_seats
    FROM v_game_summary
)

SELECT
    opponent_tier,
    day_type,
    count(*) AS games,
    round_ratio(100 * sum(filled), count(filled), 1) AS avg_sell_through_pct,
    round_ratio(100 * sum(unused), count(unused), 1) AS avg_no_show_pct,
    round_ratio(sum(price), count(price), 2) AS avg_ticket_price,
    round_ratio(sum(ticket_revenue), count(ticket_revenue), 0) AS avg_ticket_revenue,
    round_ratio(sum(unsold_seats), count(unsold_seats), 0) AS avg_unsold_seats
FROM slots
GROUP BY opponent_tier, day_type
ORDER BY
    opponent_tier <=> 'Marquee' DESC,
    opponent_tier <=> 'Standard' DESC,
    opponent_tier NULLS LAST,
    day_type
