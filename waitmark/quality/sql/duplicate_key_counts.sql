SELECT 'fact_wait_times' AS table_name, 'record_id' AS key_name,
       count(*) - count(DISTINCT [record_id]) AS duplicate_rows
FROM fact_wait_times
UNION ALL
SELECT 'dim_hospitals', 'hospital_id', count(*) - count(DISTINCT [hospital_id]) FROM dim_hospitals
