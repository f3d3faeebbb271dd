WITH counts AS (
    SELECT 'dim_periods' AS table_name, * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM dim_periods) ON COLUMNS(*))
    UNION ALL SELECT 'dim_procedures', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM dim_procedures) ON COLUMNS(*))
    UNION ALL SELECT 'dim_hospitals', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM dim_hospitals) ON COLUMNS(*))
    UNION ALL SELECT 'fact_wait_times', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM fact_wait_times) ON COLUMNS(*))
    UNION ALL SELECT 'fact_financials', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM fact_financials) ON COLUMNS(*))
)
SELECT table_name, column_name, column_index AS position,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS data_type,
       non_null_count
FROM counts AS counted (table_name, column_name, non_null_count) JOIN duckdb_columns() USING (table_name, column_name)
