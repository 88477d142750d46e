-- The rows that each stage of a refresh stores.
SELECT 1 AS stage_no, 'load' AS stage, sum(clean_rows)::BIGINT AS output_rows FROM clean_and_load
UNION ALL SELECT 2, 'analysis', sum(row_count)::BIGINT FROM run_query_pack
UNION ALL SELECT 3, 'dashboard', sum(row_count)::BIGINT FROM dashboard_refresh
UNION ALL SELECT 4, 'report', count(*) FROM report_tables
