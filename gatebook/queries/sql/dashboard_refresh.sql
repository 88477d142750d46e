-- The size of each dashboard dataset.
SELECT 'executive_cards' AS dataset, 1 AS page, count(*) AS row_count FROM executive_cards
UNION ALL SELECT 'ticketing_cards', 2, count(*) FROM ticketing_cards
UNION ALL SELECT 'game_board', 2, count(*) FROM game_board
UNION ALL SELECT 'sell_through_matrix', 2, count(*) FROM sell_through_matrix
UNION ALL SELECT 'revenue_by_ticket_type', 2, count(*) FROM revenue_by_ticket_type
UNION ALL SELECT 'fan_cards', 3, count(*) FROM fan_cards
UNION ALL SELECT 'segment_profile', 3, count(*) FROM segment_profile
UNION ALL SELECT 'rfm_grid', 3, count(*) FROM rfm_grid
UNION ALL SELECT 'retention_targets', 3, count(*) FROM retention_targets
UNION ALL SELECT 'marketing_cards', 4, count(*) FROM marketing_cards
UNION ALL SELECT 'campaign_board', 4, count(*) FROM campaign_board
UNION ALL SELECT 'segment_conversion', 4, count(*) FROM segment_conversion
UNION ALL SELECT 'sponsorship_cards', 5, count(*) FROM sponsorship_cards
UNION ALL SELECT 'sponsor_activation_board', 5, count(*) FROM sponsor_activation_board
UNION ALL SELECT 'sponsor_activation_matrix', 5, count(*) FROM sponsor_activation_matrix
UNION ALL SELECT 'recommended_actions', 6, count(*) FROM recommended_actions
