SELECT 'dim_periods' AS table_name, count(*) AS row_count, 5 AS column_count FROM dim_periods
UNION ALL SELECT 'dim_procedures', count(*), 8 FROM dim_procedures
UNION ALL SELECT 'dim_hospitals', count(*), 10 FROM dim_hospitals
UNION ALL SELECT 'fact_wait_times', count(*), 9 FROM fact_wait_times
UNION ALL SELECT 'fact_financials', count(*), 9 FROM fact_financials
