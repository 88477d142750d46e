-- The headline record.
WITH found AS (
    SELECT map(list(finding), list(label)) AS labels, map(list(finding), list(metric)) AS metrics,
           map(list(finding), list(conversion_rate_pct)) AS converting,
           map(list(finding), list(cost_per_conversion)) AS costing
    FROM finding_rows LEFT JOIN campaign_performance ON id = campaign_id
),
rounded AS (
    SELECT map(list(name), list(round_even(round(10 * figure, 9), 0) / 10)) AS tenths
    FROM (
        SELECT day_type AS name, mean_no_show_pct AS figure FROM no_show_by_day_type
        UNION ALL SELECT channel_group, roi FROM owned_vs_paid_roi
    )
)
SELECT home_games, ticket_revenue, revenue_per_game, tickets_sold, tickets_scanned,
       avg_ticket_price, sell_through_pct, attendance_rate_pct, no_show_pct, unique_buyers,
       avg_spend_per_fan, repeat_purchase_rate_pct, retention_rate_pct, campaign_conversion_pct,
       campaign_revenue, sponsor_engagements, partner_value,
       labels['best_tier_day'] AS best_tier_day, metrics['best_tier_day'] AS best_tier_day_pct,
       labels['worst_tier_day'] AS worst_tier_day, metrics['worst_tier_day'] AS worst_tier_day_pct,
       tenths['Weekday'] AS weekday_no_show_pct, tenths['Weekend'] AS weekend_no_show_pct,
       soft_games, round_even(soft_unsold_share_pct, 0) AS soft_unsold_share_pct,
       at_risk_fans, at_risk_revenue, at_risk_recover, plan_candidates,
       (SELECT pct_of_revenue FROM segment_value WHERE segment = 'Season Ticket Member')
           AS member_revenue_share_pct,
       tenths['owned'] AS owned_roi, tenths['paid'] AS paid_roi,
       labels['best_campaign'] AS best_campaign, metrics['best_campaign'] AS best_campaign_roi,
       converting['best_campaign'] AS best_campaign_conv,
       labels['worst_campaign'] AS worst_campaign, metrics['worst_campaign'] AS worst_campaign_roi,
       converting['worst_campaign'] AS worst_campaign_conv,
       costing['worst_campaign'] AS worst_campaign_cpa,
       labels['best_campaign_type'] AS best_campaign_type,
       metrics['best_campaign_type'] AS best_campaign_type_roi,
       labels['top_segment_conv'] AS top_segment_conv,
       metrics['top_segment_conv'] AS top_segment_conv_pct,
       labels['top_activation'] AS top_activation, metrics['top_activation'] AS top_activation_rate,
       labels['low_activation'] AS low_activation, metrics['low_activation'] AS low_activation_rate,
       labels['top_sponsor'] AS top_sponsor,
       metrics['top_sponsor']::BIGINT AS top_sponsor_engagements,
       (SELECT sponsor_name FROM weak_sponsors WHERE position = 1) AS weak_sponsor_1,
       (SELECT sponsor_name FROM weak_sponsors WHERE position = 2) AS weak_sponsor_2
FROM season_kpis
POSITIONAL JOIN repeat_and_retention
POSITIONAL JOIN soft_game_opportunity
POSITIONAL JOIN win_back_opportunity
POSITIONAL JOIN upsell_opportunity
POSITIONAL JOIN found
POSITIONAL JOIN rounded
