-- Purchases, attendance and campaign responses of every fan, buyer or not. Sales shrink to one row
-- per fan and game before they meet the games, so that no distinct count is needed.
WITH games_bought AS (
    SELECT fan_id, game_id, sum(quantity) AS tickets, sum(ticket_revenue) AS spend
    FROM {database}.ticket_sales
    GROUP BY fan_id, game_id
),

activity AS (
    SELECT
        fan_id,
        struct(
            count(game_id) AS games,
            sum(tickets) AS tickets,
            sum(spend) AS spend,
            max(game_date) AS latest
        ) AS bought
    FROM games_bought
    LEFT JOIN {database}.games USING (game_id)
    GROUP BY fan_id
),

visits AS (
    SELECT fan_id, struct(sum(scanned_flag) AS games, sum(tickets_scanned) AS tickets) AS used
    FROM {database}.attendance
    GROUP BY fan_id
),

inboxes AS (
    SELECT fan_id, struct(count(*) AS sent, sum(opened) AS opened, sum(converted) AS won) AS mail
    FROM {database}.campaign_responses
    GROUP BY fan_id
)

SELECT
    fan_id,
    membership_status,
    zeroifnull(bought.games) AS games_purchased,
    zeroifnull(bought.tickets) AS tickets_purchased,
    zeroifnull(used.games) AS games_attended,
    zeroifnull(used.tickets) AS tickets_scanned,
    CAST(zeroifnull(bought.spend) AS DECIMAL(18, 2)) AS total_spend,
    bought.latest AS last_game_date,
    zeroifnull(mail.sent) AS messages_received,
    zeroifnull(mail.opened) AS messages_opened,
    zeroifnull(mail.won) AS campaign_conversions
FROM {database}.fans
LEFT JOIN activity USING (fan_id)
LEFT JOIN visits USING (fan_id)
LEFT JOIN inboxes USING (fan_id)
