-- Every game's crowd and sponsor engagements.
SELECT game_id, game_label, opponent_tier, tickets_scanned, sponsor_engagements FROM game_board
