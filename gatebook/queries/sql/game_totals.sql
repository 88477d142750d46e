-- Every game with the totals of the facts that point to it.
SELECT *
FROM labelled_games
LEFT JOIN (
    SELECT game_id, sum(quantity)::BIGINT AS sold, sum(ticket_revenue)::DECIMAL(18, 2) AS revenue
    FROM filled_sales GROUP BY game_id
) USING (game_id)
LEFT JOIN (
    SELECT game_id, count(*) AS gate_records, sum(tickets_scanned)::BIGINT AS scanned
    FROM clean_attendance GROUP BY game_id
) USING (game_id)
LEFT JOIN (
    SELECT game_id, sum(engagements)::BIGINT AS engagements FROM sponsorship GROUP BY game_id
) USING (game_id)
