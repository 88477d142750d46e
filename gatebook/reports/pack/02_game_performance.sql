-- Which games need promotion: every game against the average game, with its rank by revenue.
WITH exact AS (
    SELECT *, CAST(sell_through AS DECIMAL(14, 4)) AS filled
    FROM v_ranked_games
),

compared AS (
    SELECT *, (SELECT struct(sum(filled) AS filled, count(filled) AS games) FROM exact) AS season
    FROM exact
)

SELECT
    game_id,
    game_date,
    opponent,
    opponent_tier,
    weekday,
    game_type,
    tickets_sold,
    tickets_scanned,
    unsold_seats,
    sell_through_pct,
    no_show_pct,
    avg_ticket_price,
    ticket_revenue,
    revenue_rank,
    round_ratio(
        100 * (filled * season.games - season.filled), season.games, 1
    ) AS sell_through_vs_avg_pts
FROM compared
ORDER BY game_date, game_id
