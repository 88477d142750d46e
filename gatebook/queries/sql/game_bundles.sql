-- For each soft game, the club's other games by how strongly the same fans buy both.
WITH bought AS (
    SELECT DISTINCT club_id, game_id, fan_id
    FROM valid_sales JOIN games USING (game_id)
    WHERE ticket_type = 'Single Game' AND fan_id IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY game_id) AS buyers,
           count(DISTINCT fan_id) OVER (PARTITION BY club_id) AS club_buyers
    FROM bought
), pairs AS (
    SELECT soft.game_id AS soft_game_id, partner.game_id AS partner_game_id,
           soft.buyers AS soft_buyers, partner.buyers AS partner_buyers,
           count(*) AS shared_buyers, soft.club_buyers
    FROM counted AS soft JOIN counted AS partner USING (club_id, fan_id)
    WHERE soft.game_id <> partner.game_id AND soft.game_id IN (SELECT game_id FROM soft_games)
    GROUP BY ALL
)
SELECT soft_game_id, partner_game_id,
       (row_number() OVER (
           PARTITION BY soft_game_id ORDER BY shared_buyers / partner_buyers DESC, partner_game_id
       ))::INT AS position,
       soft_buyers, partner_buyers, shared_buyers, club_buyers,
       shared_buyers * club_buyers / (soft_buyers * partner_buyers) AS affinity
FROM pairs
