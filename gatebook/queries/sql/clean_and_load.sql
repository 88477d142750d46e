-- The size of every published table.
SELECT * FROM row_count_report
UNION ALL SELECT 'fan_segments', NULL, count(*) FROM first_fans
