-- The size of each standard report.
SELECT '01_season_kpis' AS result_name, count(*) AS row_count, 15 AS column_count FROM season_kpis
UNION ALL SELECT '02_game_performance', count(*), 15 FROM game_performance
UNION ALL SELECT '03_tier_day_performance', count(*), 8 FROM tier_day_performance
UNION ALL SELECT '04_segment_value', count(*), 9 FROM segment_value
UNION ALL SELECT '05_repeat_and_retention', count(*), 6 FROM repeat_and_retention
UNION ALL SELECT '06_campaign_performance', count(*), 15 FROM campaign_performance
UNION ALL SELECT '07_campaign_type_performance', count(*), 8 FROM campaign_type_performance
UNION ALL SELECT '08_conversion_by_segment', count(*), 5 FROM conversion_by_segment
UNION ALL SELECT '09_sponsor_performance', count(*), 8 FROM sponsor_performance
UNION ALL SELECT '10_activation_performance', count(*), 7 FROM activation_performance
UNION ALL SELECT '11_at_risk_fans', count(*), 8 FROM at_risk_fans
UNION ALL SELECT '12_upsell_candidates', count(*), 10 FROM upsell_candidates
