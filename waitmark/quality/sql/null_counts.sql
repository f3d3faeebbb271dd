SELECT 'fact_wait_times' AS table_name, name AS column_name, value AS null_count
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM fact_wait_times) ON COLUMNS(*))
UNION ALL
SELECT 'dim_hospitals', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM dim_hospitals) ON COLUMNS(*))
