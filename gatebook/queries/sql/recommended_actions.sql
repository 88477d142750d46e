-- The six actions.
SELECT 1 AS action_no, 'win_back' AS action, 'At-Risk Fan' AS target,
       at_risk_fans AS audience_size, at_risk_recover AS sizing
FROM win_back_opportunity
UNION ALL
SELECT 2, 'weekday_bundles', 'Soft games', soft_games, soft_gain FROM soft_game_opportunity
UNION ALL
SELECT 3, 'plan_upsell', 'Plan candidates', plan_candidates, plan_gain FROM upsell_opportunity
UNION ALL
SELECT 4, 'channel_shift', (SELECT label FROM finding_rows WHERE finding = 'top_segment_conv'),
       coalesce(max(campaigns), 0), max(cost)::DOUBLE
FROM owned_vs_paid_roi WHERE channel_group = 'paid'
UNION ALL
SELECT 5, 'sponsor_activations', string_agg(sponsor_name, ' and ' ORDER BY position), count(*),
       (SELECT metric FROM finding_rows WHERE finding = 'top_activation')
FROM weak_sponsors WHERE lowest_two
UNION ALL
SELECT 6, 'no_show_outreach', 'Season Ticket Member', count(*), sum(total_spend)::DOUBLE
FROM low_usage_members
